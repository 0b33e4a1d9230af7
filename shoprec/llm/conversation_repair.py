"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation has at most one system turn, at its start, and then user and assistant
in turns, ending with the assistant.  Turns can be kept, given the other role, deleted, or
inserted without text; the cheapest way wins.

What a repair costs depends only on a conversation's signature: one letter a turn for its
role and fault.  Signatures that end alike share that ending, so all of them together form
an automaton that is built from the end: each node is one ending, and knows for every state
of the grammar what the rest costs and how its cheapest audit goes on.  Sorting signatures
by their reversed letters brings equal endings together.  A task then holds one path of the
automaton at a time, and computes every node once for all conversations that end so.

Of a whole conversation only its signature and audit, a letter a turn, are ever in one row.
Texts are read turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoprec.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF_COST = 1

#: States of the grammar by the last turn: none, system, user, assistant.  Roles go by their first letter.
NONE, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The turn that can follow each state, if it isn't the system's.
NEXT = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Cheapest insertions that end a conversation in each state.
ENDING = ("", INSERT * 2, INSERT, "")

#: Letters of a signature: the role's first letter or OTHER, as a capital if the text is cut off; FAULTY turns have to go.
OTHER, FAULTY = "x", "d"
FAULTS = ["blank", "duplicate", "truncated"]

#: A node: costs by state; places of the audits in their order; first edits and next state by state.
Node = tuple[tuple[int, ...], tuple[int, ...], tuple[tuple[str, int], ...]]


def _ranked(audits: list) -> tuple[int, ...]:
    order = sorted(set(audits))
    return tuple(order.index(a) for a in audits)


LAST: Node = (tuple(COST[INSERT] * len(e) for e in ENDING), _ranked(list(ENDING)), ())


@cache
def node_before(letter: str, costs: tuple[int, ...], places: tuple[int, ...]) -> Node:
    """The node of a turn and all that follows it, from the following node's costs and order of audits.

    Audits are never compared in full: two that begin with different edits differ there, and
    others are ordered as their rests are.
    """
    best = []
    for state in range(4):
        ways = []
        here, inserted = state, ""
        for _ in range(3):  # more insertions only lead back
            paid = COST[INSERT] * len(inserted)
            ways.append((paid + COST[DELETE] + costs[here], inserted + DELETE, places[here], here))
            if letter != FAULTY:
                extra = paid + CUT_OFF_COST * letter.isupper()
                after = AFTER.get((here, letter.lower()))
                if after is not None:
                    ways.append((extra + COST[KEEP] + costs[after], inserted + KEEP, places[after], after))
                ways.append((extra + COST[REROLE] + costs[NEXT[here]], inserted + REROLE, places[NEXT[here]], NEXT[here]))
            here, inserted = NEXT[here], inserted + INSERT
        best.append(min(ways))
    return tuple(b[0] for b in best), _ranked([b[1:3] for b in best]), tuple((b[1], b[3]) for b in best)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(signature, cost, audit) of signatures that come sorted by their reversed letters."""
    path: list[tuple[int, Node]] = []  # nodes of the last signature from its end, costs relative to a base
    earlier = ""
    for batch in batches:
        costs, audits = [], []
        for reverse in batch.column("reverse").to_pylist():
            del path[len(commonprefix((earlier, reverse))) :]
            for letter in reverse[len(path) :]:
                base, (following, places, _) = path[-1] if path else (0, LAST)
                node = node_before(letter, following, places)
                least = min(node[0])  # endings that differ by a constant only share their work
                path.append((base + least, (tuple(c - least for c in node[0]), *node[1:])))
            earlier = reverse
            base, top = path[-1] if path else (0, LAST)
            state, audit = NONE, []
            for _, node in reversed(path):
                edits, state = node[2][state]
                audit.append(edits)
            costs.append(base + top[0][NONE])
            audits.append("".join(audit) + ENDING[state])
        yield pa.RecordBatch.from_arrays([batch.column("signature"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["signature", "cost", "audit"])


def solve_signatures(signatures: DataFrame) -> DataFrame:
    """(signature, cost, audit) of each distinct ``signature``: the cheapest edits, the least in ASCII order on ties."""
    reversed_too = signatures.select("signature").distinct().select("signature", F.reverse("signature").alias("reverse"))
    endings_together = reversed_too.repartitionByRange("reverse").sortWithinPartitions("reverse")
    return endings_together.mapInArrow(_solve, "signature string, cost long, audit string")


def _in_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def _turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    return turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))


def audit_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: id, gaps, blank, duplicate, truncated, illegal, cost and audit.

    Turns go by number, those without one first, and equal ones by role and text.  A turn
    counts for its first fault: no text, role and text seen earlier, or no full stop,
    question or exclamation mark at the end.  ``gaps`` are numbers missing between the first
    and the last, ``illegal`` neighbours whose roles can't follow each other.  A missing role
    or text counts as one space, and turns without an id form one conversation.
    """
    rows = _turns(turns, id_col, turn_col, role_col, text_col)
    conversation = Window.partitionBy("id").orderBy(*_in_order())
    same = Window.partitionBy("id", "role", "text").orderBy("turn")
    first = F.substring("role", 1, 1)
    pair = F.concat(F.lag(first).over(conversation), first)
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    known = F.when(first.isin("s", "u", "a"), first).otherwise(OTHER)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), FAULTY).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    judged = rows.select(
        "id", "turn", "role", F.row_number().over(conversation).alias("place"), fault.alias("fault"),
        (~pair.isin("su", "ua", "au")).alias("illegal"), (F.col("turn").isNotNull() & ~F.lag("turn").over(conversation).eqNullSafe(F.col("turn"))).alias("new_number"),
    )
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_if("new_number")
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    signed = judged.groupBy("id").agg(
        F.coalesce(numbers, F.lit(0)).alias("gaps"), *map(count, FAULTS), F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))), lambda t: t["letter"]), "").alias("signature"),
    )
    signed = stored(signed, "signatures")  # three steps need them, and none should read the texts again
    solved = solve_signatures(signed)
    return signed.join(solved, "signature").select(F.col("id").alias(id_col), "gaps", *FAULTS, "illegal", "cost", "audit")


def repair_conversations(
    turns: DataFrame, audits: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The turns of all repaired conversations: id, position from 1, edit, role and text.

    ``audits`` comes from :func:`audit_conversations` over the same turns.  The turns of a
    conversation lie together and in order.
    """
    rows = _turns(turns, id_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    none = F.lit(None)
    headed = audits.select(F.col(id_col).alias("id"), none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("text"), "audit")
    # An audit comes right before its conversation's turns, so no turn needs a copy of it.
    sorted_rows = rows.unionByName(headed).repartition("id").sortWithinPartitions("id", F.col("audit").isNull(), *_in_order())
    schema = T.StructType([
        T.StructField("id", rows.schema["id"].dataType), T.StructField("position", T.LongType()),
        T.StructField("edit", T.StringType()), T.StructField("role", T.StringType()), T.StructField("text", T.StringType()),
    ])
    return sorted_rows.mapInArrow(_edit, schema).withColumnRenamed("id", id_col)


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, at, last, state, position = "", 0, 0, NONE, 0
    for batch in batches:
        taken, positions, edits, roles, texts = [], [], [], [], []

        def put(row: int, edit: str, role: str | None, text: str) -> None:
            nonlocal state, position
            state = AFTER[state, role[0]] if edit == KEEP else NEXT[state]
            position += 1
            for column, value in zip((taken, positions, edits, roles, texts), (row, position, edit, role if edit == KEEP else ROLE[state], text)):
                column.append(value)

        for row, (opened, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("audit", "role", "text")))):
            if opened is not None:
                audit, at, last, state, position = opened, 0, len(opened.rstrip(INSERT)) - 1, NONE, 0
                continue
            while audit[at] == INSERT:
                put(row, INSERT, None, "")
                at += 1
            if audit[at] != DELETE:
                put(row, audit[at], role, text)
            at += 1
            if at > last:  # what is left are insertions after the last turn
                for _ in audit[at:]:
                    put(row, INSERT, None, "")
        columns = [batch.column("id").take(pa.array(taken, pa.int64())), pa.array(positions, pa.int64()), *(pa.array(c, pa.string()) for c in (edits, roles, texts))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "position", "edit", "role", "text"])


def conversation_digests(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, sha256) over the lines ``role:text`` of every conversation that :func:`repair_conversations` returns.

    Turns are read in the order they come in.  A conversation without turns has no row.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ids, digests = [], []
            for value, position, role, text in zip(*(batch.column(c).to_pylist() for c in (id_col, "position", "role", "text"))):
                if position == 1:
                    if state is not None:
                        ids.append(current)
                        digests.append(state.hexdigest())
                    current, state = value, hashlib.sha256()
                state.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(id_col).type), pa.array(digests, pa.string())], [id_col, "sha256"])
            kind = batch.column(id_col).type
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()])], [id_col, "sha256"])

    return repaired.mapInArrow(digest, T.StructType([repaired.schema[id_col], T.StructField("sha256", T.StringType())]))
