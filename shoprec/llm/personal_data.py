"""Personal data in texts, and the words beside it that give it away.

Emails, network addresses, payment cards and phone numbers are found by their form.  Each
is a protected entity.  A word that stands beside an entity discloses it in so far as the
two are seen together: with n(t) documents in the corpus that use the word t, and n(t,e)
that have it within five words of the entity e, t reveals the share

    PMI(t; e) / IC(e) = 1 + ln(d * n(t,e) / n(t)) / IC(e)

of the entity's information content IC(e).  The discount d = (c - 1) / c for c different
contexts takes off the one context that chance alone gives every rare word, so a word needs
no fixed number of uses, but never convicts itself.  In documents that hold the entity,
words over the first threshold are generalised and words over the second are removed,
wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprec.llm.decontamination import WORD, lower_ascii
from shoprec.llm.storage import prefilter, stored

# The possessive forms match what greedy ones would, without going back in long texts. A match
# begins where a run of its characters does, or where the match before it ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
KINDS = [*PATTERNS, "generalised", "removed"]

NEIGHBOURS = 5
GENERALISE, REMOVE = 0.9, 0.97

SPACE_BESIDE = 120


def _passes(kind: Column, match: Column) -> Column:
    """Whether a match of a form is valid: number ranges, digit counts and check digits."""
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    digits = F.regexp_replace(match, r"[^0-9]", "")
    n = F.length(digits)

    def luhn(total: Column, place: Column) -> Column:
        digit = F.substring(digits, n - place, F.lit(1)).cast("int")
        doubled = digit * F.when(place % 2 == 1, 2).otherwise(1)
        return total + doubled - F.when(doubled > 9, 9).otherwise(0)

    is_card = n.between(14, 19)
    checked = F.when(is_card, F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), luhn) % 10 == 0).otherwise(False)
    return (
        F.when(kind == "ip", match.rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
        .when(kind == "card", checked)
        .when(kind == "phone", n.between(10, 15))
        .otherwise(True)
    )


def _matches(docs: DataFrame) -> DataFrame:
    """(doc, version, kind, start, end, match, before, after): valid matches with the text beside them."""
    some = docs.where(F.col("text").rlike("[0-9@]"))
    hints = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+")}
    forms = F.array(
        *(
            F.struct(
                F.lit(kind).alias("kind"),
                F.when(hints.get(kind, F.lit(True)), F.regexp_extract_all("text", F.lit(form), F.lit(0))).alias("found"),
                F.when(hints.get(kind, F.lit(True)), F.split("text", form, -1)).alias("gaps"),
            )
            for kind, form in PATTERNS.items()
        )
    )
    each = (
        some.select("doc", "version", F.explode(forms).alias("form"))
        .where(F.size("form.found") > 0)
        .select("doc", "version", "form.kind", F.posexplode(F.arrays_zip("form.found", "form.gaps", F.slice("form.gaps", F.lit(2), F.size("form.gaps")).alias("next"))).alias("nth", "m"))
        .where(F.col("m.found").isNotNull())
        .select(
            "doc", "version", "kind", "nth",
            F.col("m.found").alias("match"),
            F.length("m.gaps").alias("gap"),
            F.right("m.gaps", F.lit(SPACE_BESIDE)).alias("before"),
            F.left("m.next", F.lit(SPACE_BESIDE)).alias("after"),
        )
        .distinct()
    )
    placed = _with_places(each, "kind")
    return placed.where(_passes(F.col("kind"), F.col("match"))).select("doc", "version", "kind", "start", "end", "match", "before", "after")


def _with_places(found: DataFrame, *keys: str) -> DataFrame:
    """``found`` with start and end of each match: it comes ``gap`` characters after the one before, ``nth`` giving the order."""
    so_far = Window.partitionBy("doc", "version", *keys).orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    return found.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))


def _neighbours(matches: DataFrame) -> DataFrame:
    """(doc, version, entity, context, term): the words next to each entity."""
    words = lambda c: F.regexp_extract_all(c, F.lit(WORD), F.lit(0))

    def beside(side: str, nearest_last: bool) -> DataFrame:
        n = F.size("words")
        # A word that the cut went through is no whole word.
        whole = F.when(F.length(side) < SPACE_BESIDE, True).otherwise(F.col("nth") > 0 if nearest_last else F.col("nth") < n - 1)
        near = F.col("nth") >= n - NEIGHBOURS if nearest_last else F.col("nth") < NEIGHBOURS
        return (
            matches.withColumn("words", words(F.col(side)))
            .select("*", F.posexplode("words").alias("nth", "word"))
            .where(whole & near)
            .select("doc", "version", F.struct("kind", "match").alias("entity"), F.xxhash64("before", "after").alias("context"), lower_ascii(F.col("word")).alias("term"))
        )

    return beside("before", True).unionByName(beside("after", False)).where(~F.col("term").rlike("^[0-9]+$"))


def revealing_terms(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """(entity, term, kind): words that disclose an entity, by how often the corpus has both together."""
    neighbours = _neighbours(matches)
    together = (
        neighbours.groupBy("entity", "term")
        .agg(F.count_distinct(F.struct("doc", "version")).alias("together"), F.count_distinct("context").alias("contexts"))
        .where(F.col("contexts") > 1)  # with one context the discount leaves nothing
    )
    together = stored(together, "together")
    # Each document names a word once, so that documents are counted before anything is shuffled.
    named = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD), F.lit(0)))).alias("term"))
    everywhere = prefilter(named, F.col("term"), together.select("term").distinct(), F.col("term")).groupBy("term").agg(F.count("*").alias("uses"))
    corpus = docs.agg(F.sum(F.regexp_count("text", F.lit(WORD))).alias("n")).first()["n"] or 1
    beside = neighbours.groupBy("entity").agg(F.count("*").alias("beside"))
    discount = (F.col("contexts") - 1) / F.col("contexts")
    share = discount * F.least(F.col("together") / F.col("uses"), F.lit(1.0))
    disclosure = 1 + F.log(share) / F.greatest(-F.log(F.col("beside") / F.lit(float(corpus))), F.lit(1e-9))
    return (
        together.join(everywhere, "term")
        .join(beside, "entity")
        .withColumn("disclosure", disclosure)
        .where(F.col("disclosure") >= GENERALISE)
        .select("entity", "term", F.when(F.col("disclosure") >= REMOVE, "removed").otherwise("generalised").alias("kind"))
    )


def _disclosing(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """(doc, version, kind, start, end): all words of a document that reveal an entity it holds."""
    holds = matches.select("doc", "version", F.struct("kind", "match").alias("entity")).distinct()
    terms = holds.join(revealing_terms(docs, matches), "entity").groupBy("doc", "version").agg(
        F.collect_set("term").alias("terms"), F.collect_set(F.when(F.col("kind") == "removed", F.col("term"))).alias("removed")
    )
    terms = stored(terms.withColumnsRenamed({"doc": "of_doc", "version": "of_version"}), "disclosing")
    letter = WORD[:-1]
    some = prefilter(docs, F.col("version"), terms, F.col("of_version"))
    joined = some.join(terms, some["doc"].eqNullSafe(terms["of_doc"]) & (some["version"] == terms["of_version"]))
    # Words hold no sign that means anything in a pattern.
    form = F.concat(F.lit(f"(?<!{letter})(?:"), F.array_join("terms", "|"), F.lit(f")(?!{letter})"))
    found = joined.select("doc", "version", "removed", lower_ascii(F.col("text")).alias("text"), form.alias("form")).select(
        "doc", "version", "removed",
        F.posexplode(F.arrays_zip(F.regexp_extract_all("text", F.col("form"), F.lit(0)).alias("match"), F.split("text", F.col("form"), -1).alias("gap"))).alias("nth", "m"),
    )
    found = found.where(F.col("m.match").isNotNull()).select("doc", "version", "removed", "nth", "m.match", F.length("m.gap").alias("gap")).distinct()
    kind = F.when(F.array_contains("removed", F.col("match")), "removed").otherwise("generalised")
    return _with_places(found).select("doc", "version", kind.alias("kind"), "start", "end")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, version, kind, start, end): personal data and the words disclosing it, in code points.

    ``version`` is a hash of the text, so rows that repeat an id keep their own results.
    Nulls and empty texts have none.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    matches = stored(_matches(docs), "matches")
    own = matches.select("doc", "version", "kind", "start", "end")
    inside = own.select("doc", "version", F.col("start").alias("low"), F.col("end").alias("high"))
    words = _disclosing(docs, matches)
    same = words["doc"].eqNullSafe(inside["doc"]) & (words["version"] == inside["version"])
    # Parts of other personal data are covered already.
    words = words.join(inside, same & (words["start"] < inside["high"]) & (inside["low"] < words["end"]), "left_anti")
    return stored(own.unionByName(words), "spans")


def _joined(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """``docs``, which has doc and version, with their spans as an array ordered by start and kind."""
    order = F.array_position(F.array(*(F.lit(k) for k in KINDS)), F.col("kind"))
    lists = spans.groupBy("doc", "version").agg(F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))).alias("spans"))
    same = docs["doc"].eqNullSafe(lists["doc"]) & (docs["version"] == lists["version"])
    return docs.join(lists, same, how).select(*(docs[c] for c in docs.columns), "spans")


def document_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and an array of its spans, null where there are none.  Texts are not moved."""
    keys = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version"))
    return _joined(keys, find_personal_data(docs, id_col, text_col), "left").select(F.col("doc").alias(id_col), "spans")


def may_hold(text: Column) -> Column:
    """Whether a text has a sign or a row of digits without which it holds no personal data.  Null has none."""
    return F.coalesce(text.contains("@") | text.contains("+") | text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}|[0-9]\.[0-9]+\.[0-9]+\.[0-9]"), F.lit(False))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind in brackets and disclosing words generalised or removed.

    A word is generalised to what it is: a name, a code with digits, or a word.  Texts
    without personal data stay as they are, nulls too, and are not moved.
    """
    spans = find_personal_data(docs, id_col, text_col)
    before = Window.partitionBy("doc", "version").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    # Of spans that overlap, the later one covers only what is left.
    apart = (
        spans.withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0)))
        .where(F.col("end") > F.col("covered"))
        .select("doc", "version", "kind", F.greatest("start", "covered").alias("start"), "end")
    )
    columns = F.struct(*(F.col(c) for c in docs.columns)).alias("row")
    some = docs.where(may_hold(F.col(text_col))).select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"), columns)
    listed = _joined(some, apart, "left")

    def piece(span: Column, nth: Column) -> Column:
        last_end = F.when(nth == 0, 0).otherwise(F.get("spans", nth - 1)["end"])
        word = F.substring("text", span["start"].cast("int") + 1, (span["end"] - span["start"]).cast("int"))
        broader = F.when(word.rlike("[0-9]"), "[CODE]").when(word.rlike(r"^\p{Lu}"), "[NAME]").otherwise("[WORD]")
        mark = F.when(span["kind"] == "removed", "").when(span["kind"] == "generalised", broader).otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.concat(F.substring("text", last_end.cast("int") + 1, (span["start"] - last_end).cast("int")), mark)

    rest = F.substring("text", F.element_at("spans", -1)["end"].cast("int") + 1, F.length("text"))
    clean = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.concat(F.array_join(F.transform("spans", piece), ""), rest))
    cleaned = listed.select(*(clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
    return docs.where(~may_hold(F.col(text_col))).unionByName(cleaned)
