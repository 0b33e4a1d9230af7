"""Fill-in-the-middle training texts: a text is cut twice and its middle moved to the end.

Cuts fall between units only: a run of ASCII letters is one unit, any other character
another.  Finding the k-th unit of a text is a select on a bit vector.  The UTF-8 bytes of
a whole batch are viewed as 64-bit words, eight bytes at a time; plain arithmetic on the
words marks each byte that ends a unit, and bit counts give the units of every word.  A
search in their running sum finds the word that holds the k-th unit, and one
multiplication its byte.  No text is split into pieces, and texts themselves stay in the
JVM: only the sizes of the parts come back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Forms of a text: as it was, or prefix-suffix-middle, or suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"
PLAIN_FROM, SPM_BELOW = 90, 20  # percent
PARTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n_units", "prefix_chars", "middle_chars")])


def _each_byte(value: int) -> np.uint64:
    return np.uint64(int.from_bytes(bytes([value] * 8), "little"))


ONES, LOW, FLAG, CASE = map(_each_byte, (0x01, 0x7F, 0x80, 0x20))
FROM_A, PAST_Z = _each_byte(0x80 - ord("a")), _each_byte(0x80 - ord("z") - 1)


def flagged_bytes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The top bit of each byte that ends a unit, and of each byte that begins a character.

    ``words`` is one run of text; where texts meet, letters look like one unit.
    """
    lower = (words | CASE) & LOW
    letters = (lower + FROM_A) & ~(lower + PAST_Z) & ~words & FLAG
    inside = words & ~(words << np.uint64(1)) & FLAG  # 10xxxxxx goes on with a character
    following = lambda flags: (flags >> np.uint64(8)) | (np.append(flags[1:], np.uint64(0)) << np.uint64(56))
    return ~following(inside) & ~(letters & following(letters)) & FLAG, ~inside & FLAG


class Flags:
    """Rank and select on flagged bytes."""

    def __init__(self, flags: np.ndarray):
        self.flags = flags
        self.sums = np.concatenate(([0], np.cumsum(np.bitwise_count(flags), dtype=np.int64)))

    def before(self, byte: np.ndarray) -> np.ndarray:
        """How many flagged bytes lie before ``byte``."""
        word, inside = byte >> 3, (byte & 7).astype(np.uint64)
        earlier = (np.uint64(1) << (np.uint64(8) * inside)) - np.uint64(1)
        return self.sums[word] + np.bitwise_count(self.flags[word] & earlier)

    def after(self, k: np.ndarray) -> np.ndarray:
        """The place after the ``k``-th flagged byte, counted from 1."""
        word = np.searchsorted(self.sums, k, side="left") - 1
        rank = (k - self.sums[word]).astype(np.uint64)
        running = (self.flags[word] >> np.uint64(7)) * ONES  # each byte: flags up to here
        reached = ((running | FLAG) - rank * ONES) & FLAG
        return word * 8 + 9 - np.bitwise_count(reached)


def cut_sizes(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and characters before the first cut and between both.

    With n units, a draw cuts after draw % (n + 1) of them.
    """
    column = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    start = int(offsets[0])
    bounds, size = offsets - start, int(offsets[-1]) - start
    padded = np.zeros(size // 8 * 8 + 8, np.uint8)
    if size:
        padded[:size] = np.frombuffer(data, np.uint8)[start : start + size]
    ends, chars = flagged_bytes(padded.view("<u8"))
    last = bounds[1:][np.diff(bounds) > 0] - 1
    ends.view(np.uint8)[last] |= 0x80
    ends, chars = Flags(ends), Flags(chars)

    done = ends.before(bounds)
    units = np.diff(done)
    drawn = np.sort(np.stack((first, second)) % (units + 1), axis=0)
    cut = np.where(drawn > 0, ends.after(np.maximum(done[:-1] + drawn, 1)), bounds[:-1])
    so_far = chars.before(np.stack((bounds[:-1], *cut)))
    return units, so_far[1] - so_far[0], so_far[2] - so_far[1]


@F.arrow_udf(PARTS)
def _parts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    sizes = cut_sizes(texts, first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False))
    return pa.StructArray.from_arrays([pa.array(s.astype(np.int64)) for s in sizes], PARTS.names)


def draws(id_col: str, seed: int = 1) -> list[Column]:
    """Four numbers of 32 bits for every id, the same in each run.  A null id counts as an empty one."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """One row per row of ``docs``: id, n_units, form, prefix_chars, middle_chars and the new ``text``.

    Null texts count as empty.  Empty texts and texts that hold one of the marks stay PLAIN,
    and so do ten in a hundred others; the sizes of their parts are null.  Rows that repeat
    an id are drawn alike.
    """
    first, second, third, fourth = draws(id_col, seed)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (third % 100 >= PLAIN_FROM)
    form = F.when(plain, PLAIN).when(fourth % 100 < SPM_BELOW, SPM).otherwise(PSM)
    cut = docs.select(F.col(id_col).alias("id"), text.alias("text"), form.alias("form"), _parts(text, first, second).alias("parts"))

    before, between = F.col("parts.prefix_chars").cast("int"), F.col("parts.middle_chars").cast("int")
    prefix, middle = F.substring("text", F.lit(1), before), F.substring("text", before + 1, between)
    suffix = F.substring("text", before + between + 1, F.length("text"))
    moved = {
        PSM: F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle),
        SPM: F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle),
    }
    is_cut = F.col("form") != PLAIN
    return cut.select(
        F.col("id").alias(id_col), F.col("parts.n_units").alias("n_units"), "form",
        F.when(is_cut, F.col("parts.prefix_chars")).alias("prefix_chars"), F.when(is_cut, F.col("parts.middle_chars")).alias("middle_chars"),
        F.when(F.col("form") == PSM, moved[PSM]).when(F.col("form") == SPM, moved[SPM]).otherwise(F.col("text")).alias("text"),
    )


def original_text(text: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``text`` from."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # the first part, before any mark, is empty
    return (
        F.when(form == PSM, F.concat(parts[1], parts[3], parts[2]))
        .when(form == SPM, F.concat(parts[2], parts[3], parts[1]))
        .otherwise(text)
    )
