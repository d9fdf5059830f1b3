"""Personal data in texts: patterns find it, and weak labelers that vote decide about doubtful finds.

Strict patterns give the spans that always count. Looser ones add candidates,
such as a phone number without its country or a mail address that hides its ``@``.
Labelers vote on every candidate: its form, a list of known prefixes or endings, and
the words before it. Expectation-maximisation estimates how far each labeler can be
trusted from how they agree. The votes weighted in that way then train a classifier
of spans by their outer traits, and it decides which candidates are added.

All steps are Spark expressions and aggregations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.tables import stored
from logscope.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and the look-behinds keep the search linear in long runs
# of one kind of character; they don't change what is found.
_NAME = r"[A-Za-z0-9._%+-]"
_HOST = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_STRICT = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@{_HOST}",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LOOSE = {
    "email": rf"(?<!{_NAME}){_NAME}++\x20?[\[(]at[\])]\x20?{_HOST}",
    "card": r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])",
    "phone": r"(?<![0-9])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
# Every span of digits lies in such a run: ten digits and more, or a chain of four numbers.
_DIGITS = r"[+(]?[0-9](?:[\x20().+-]*+[0-9]){9,}+|(?<![0-9])[0-9]++(?:\.[0-9]++){3,}+"
_OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}\z"

# Endings of mail hosts, first digits of card issuers, country calling codes, and address blocks not in private use.
_KNOWN = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|de|fr|es|it|uk|eu|cn|jp|ru|br|in)\z",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|172\.(?:1[6-9]|2[0-9]|3[01])\.|192\.168\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|62|35)",
    "phone": r"^(?:\+(?:1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9])",
}
# Words that often stand before personal data of a kind, and before other numbers.
_CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|address)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|client)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|fax|mobile|cell)\b",
}
_OTHER_NUMBERS = r"(?i)\b(?:isbn|issn|order|version|serial|invoice|id|no|number|total|page|sum)\b"

# The usual ways to write each kind.
_FORMS = {
    "email": r"^[a-zA-Z][^@\x20]*@",
    "ip": r"^[1-9][0-9]{0,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}\z",
    "card": r"^(?:[0-9]{15,16}|[0-9]{4}(?:([\x20-])[0-9]{4})(?:\1[0-9]{4}){2})\z",
    "phone": r"^(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]+\)\x20?)?[0-9]+(?:[\x20.-][0-9]+)*\z",
}

_CONTEXT = 40
_BLOCK = 256
_ROUNDS = 10
# How often each labeler is first taken to vote for personal data, and for anything else.
_START_YES, _START_NO = (0.8, 0.8, 0.8, 0.3, 0.9), (0.2, 0.4, 0.4, 0.05, 0.5)
_SPANS = "array<struct<start:int,stop:int,found:string,before:string>>"


def _once(value: Column, body) -> Column:
    """``body`` of a value that it uses several times but that is computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern, as structs of ``start``, ``stop`` (characters), ``found`` and ``before``.

    Splitting the text gives what lies between the matches, and adding up
    lengths gives their places. Spans are gathered in blocks of ``_BLOCK``, so
    that a text with very many of them doesn't copy its whole list for each.
    """

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        stop, before = start + F.length(pair["match"]), F.right(pair["gap"], F.lit(_CONTEXT))
        span = F.struct(start.alias("start"), stop.alias("stop"), pair["match"].alias("found"), before.alias("before"))
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        empty = F.struct(state["at"].alias("at"), F.array().cast(_SPANS).alias("spans"))
        return _once(
            F.aggregate(block, empty, add),
            lambda done: F.struct(done["at"].alias("at"), F.concat(state["spans"], F.array(done["spans"])).alias("spans")),
        )

    def blocks(pairs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(_BLOCK))
        return F.transform(starts, lambda first: F.slice(pairs, first, _BLOCK))

    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), lambda pair: pair["match"].isNotNull())
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("spans"))
    spans = F.aggregate(_once(pairs, blocks), zero, add_block, lambda state: F.flatten(state["spans"]))
    return F.coalesce(spans, F.array().cast(_SPANS))


def _holds(kind: str, found: Column) -> Column:
    """Whether a span has the numbers that its kind demands."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.coalesce(F.call_function("luhn_check", digits), F.lit(False))
    return {"email": F.lit(True), "ip": found.rlike(_OCTETS), "phone": F.length(digits).between(10, 15)}[kind]


def _candidate(kind: str, strict: bool, part: Column, span: Column) -> Column:
    """A span with its place in the text, the labelers' votes on it, and its outer traits."""
    found, before = span["found"], F.right(F.concat(part["before"], span["before"]), F.lit(_CONTEXT))
    votes = (
        _holds(kind, found),
        found.rlike(_FORMS[kind]),
        found.rlike(_KNOWN[kind]),
        before.rlike(_CUES[kind]),
        ~before.rlike(_OTHER_NUMBERS),
    )
    digits = F.least(F.length(F.regexp_replace(found, "[^0-9]", "")), F.lit(20))
    traits = (
        F.lit(kind),
        F.concat(F.lit(f"{kind} of digits "), digits.cast("string")),
        F.concat(F.lit("parted by "), F.left(F.regexp_replace(found, r"[^\x20().@-]", ""), F.lit(3))),
        F.concat(F.lit("after "), F.regexp_replace(F.right(before, F.lit(1)), r"[^\x20-\x2F\x3A-\x40]", "a")),
    )
    return F.struct(
        F.lit(KINDS.index(kind)).alias("kind"),
        (part["start"] + span["start"]).alias("start"),
        (part["start"] + span["stop"]).alias("stop"),
        F.lit(strict).alias("strict"),
        F.array(*(vote.cast("int") for vote in votes)).alias("votes"),
        F.array(*traits).alias("traits"),
    )


def _candidates(part: Column, *kinds: str) -> Column:
    """Candidates of some kinds in one part of a text; loose ones only where no strict one lies."""

    def spans(kind: str, strict: bool) -> Column:
        found = located(part["found"], (_STRICT if strict else _LOOSE)[kind])
        if strict:
            found = F.filter(found, lambda span: _holds(kind, span["found"]))
        return F.transform(found, lambda span: _candidate(kind, strict, part, span))

    def with_loose(sure: Column) -> Column:
        loose = F.concat(*(spans(kind, False) for kind in kinds if kind in _LOOSE))
        return F.concat(sure, F.filter(loose, lambda one: ~F.exists(
            sure, lambda other: (one["start"] < other["stop"]) & (other["start"] < one["stop"])
        )))

    return _once(F.concat(*(spans(kind, True) for kind in kinds)), with_loose)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Mail addresses, IP addresses, card and phone numbers in each text: ``doc_id, spans``.

    ``documents`` has ``doc_id`` and ``text``; every row gives one row. A span
    has its ``kind`` (a place in ``KINDS``), ``start`` and ``stop`` in
    characters, and ``strict``, which is false for spans that the classifier
    added. They are sorted by start, then kind. Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    mails = F.when(text.contains("@") | text.contains("at)") | text.contains("at]"), text)
    whole = F.struct(F.lit(0).alias("start"), mails.alias("found"), F.lit("").alias("before"))
    in_digits = F.flatten(F.transform(located(text, _DIGITS), lambda part: _candidates(part, "ip", "card", "phone")))
    held = stored(
        documents.select("doc_id", F.concat(_once(whole, lambda part: _candidates(part, "email")), in_digits).alias("spans")),
        "personal-data-candidates",
    )
    patterns = (
        held.select(F.explode("spans").alias("span"))
        .groupBy("span.votes", "span.traits")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    trusted = accepted_traits(stored(patterns, "personal-data-votes"))
    added = F.array(*map(F.lit, trusted)).cast("array<string>")
    chosen = F.filter("spans", lambda span: span["strict"] | F.array_contains(added, F.array_join(span["traits"], "|")))
    parts = ("start", "kind", "stop", "strict")
    return held.select("doc_id", F.array_sort(F.transform(chosen, lambda span: F.struct(*(span[name] for name in parts)))).alias("spans"))


def _chance(sure: float, yes: list[float], no: list[float]) -> Column:
    """The chance that a candidate is personal data, from its votes and the labelers' reliabilities."""
    odds = F.lit(math.log(sure / (1 - sure)))
    for n, (hit, slip) in enumerate(zip(yes, no)):
        agrees = F.get("votes", n) == 1
        odds += F.when(agrees, math.log(hit / slip)).otherwise(math.log((1 - hit) / (1 - slip)))
    return 1 / (1 + F.exp(-odds))


def accepted_traits(patterns: DataFrame) -> list[str]:
    """Traits, joined by ``|``, of the candidates that the trained classifier takes for personal data.

    ``patterns`` counts the candidates (``rows``) of each combination of
    ``votes`` and ``traits``. Both come from small sets, however many texts
    there are. Each round of expectation-maximisation is one aggregation.
    """
    labelers = range(len(_START_YES))
    sure, yes, no = 0.5, list(_START_YES), list(_START_NO)
    for _ in range(_ROUNDS):
        weighed = patterns.withColumn("yes", F.col("rows") * _chance(sure, yes, no)).withColumn("no", F.expr("rows - yes"))
        sums = [F.expr(f"sum({side} * {vote})") for side in ("yes", "no") for vote in ("1", *(f"votes[{n}]" for n in labelers))]
        row = [value or 0.0 for value in weighed.agg(*sums).first()]
        (all_yes, *yes), (all_no, *no) = row[: len(row) // 2], row[len(row) // 2 :]
        sure = (all_yes + 1) / (all_yes + all_no + 2)
        yes, no = [(n + 1) / (all_yes + 2) for n in yes], [(n + 1) / (all_no + 2) for n in no]
    labelled = patterns.select("traits", "rows", (F.col("rows") * _chance(sure, yes, no)).alias("yes"))
    by_trait = labelled.select(F.explode("traits").alias("trait"), "rows", "yes").groupBy("trait")
    weights = by_trait.agg(F.log((F.sum("yes") + 1) / (F.sum(F.col("rows") - F.col("yes")) + 1)).alias("weight"))
    # Each weight holds the odds of personal data in all, which should count once.
    extra = (F.size("traits") - 1) * math.log(sure / (1 - sure))
    scores = (
        labelled.select("traits", F.explode("traits").alias("trait")).distinct()
        .join(weights, "trait")
        .groupBy("traits")
        .agg(F.sum("weight").alias("score"))
    )
    return [row[0] for row in scores.where(F.col("score") >= extra).select(F.array_join("traits", "|")).collect()]


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the strict finds by kind, a digest of them, and all spans as text."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    strict = F.filter("spans", lambda span: span["strict"])
    names = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["stop"])), ","
        )

    def count(kind: int) -> Column:
        return F.size(F.filter(strict, lambda span: span["kind"] == kind)).cast("long")

    counts = [count(place).alias(f"n_{kind}") for place, kind in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(written(strict).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )
