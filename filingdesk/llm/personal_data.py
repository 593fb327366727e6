"""Find personal data in texts: strict patterns, and looser finds judged by learned labelers.

Strict e-mail addresses, IP addresses, card numbers and phone numbers always count.  Looser forms
(addresses with a spelt-out "at", national phone numbers, card numbers with a wrong check digit) are
candidates.  Three labelers vote on every find: its pattern, lists of known beginnings and endings,
and the words before it.  Expectation-maximisation over the counts of all votes estimates how reliable
each labeler is; the chances that follow train a classifier of spans, which decides on the candidates.

All work on texts is done by built-in functions.  Patterns are possessive, so that long runs of one
character cost no more than others.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Text that a strict pattern can't do without; a quick look for it spares most texts the pattern.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9.-])\(?[2-9][0-9]{2}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
}
#: Endings of e-mail addresses, beginnings of card numbers by issuer, and area codes of no region.
KNOWN_ENDING = r"(?i)(com|org|net|edu|gov|info|biz|io|de|fr|es|uk|eu|it|nl|ch|at)$"
KNOWN_ISSUER = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)"
NO_REGION = r"^\D*(?:[01]|.11|555\D*555)"
CUES = {
    "email": r"(?i)\b(e-?mail|mail|contact|write to|reach|courriel|correo)\b",
    "ip": r"(?i)\b(ip|address|host|server|client|login)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(phone|tel|telephone|call|mobile|cell|fax|telefon|móvil)\b",
}
OTHER_CUES = r"(?i)\b(order|invoice|isbn|version|serial|part|model|section|figure|total|id|no)\b[^A-Za-z]*$"
BEFORE = 40
SURE = 0.9


def located(text: Column, pattern: str, wanted: Callable[[Column], Column]) -> Column:
    """The wanted matches of a pattern as (start, end, found), in characters from 0.

    The list is copied for each match that it takes, so the many that aren't wanted are left out at once."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.expr("struct(0 as at, cast(array() as array<struct<start:int,end:int,found:string>>) as spans)")

    def step(state: Column, pair: Column) -> Column:
        start = state.at + F.length(pair["0"])
        end = start + F.length(pair["1"])
        longer = F.concat(state.spans, F.array(F.struct(start.alias("start"), end.alias("end"), pair["1"].alias("found"))))
        return F.struct(end.alias("at"), F.when(wanted(pair["1"]), longer).otherwise(state.spans).alias("spans"))

    pairs = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("0"), found.alias("1"))
    return F.aggregate(pairs, empty, step, lambda state: state.spans)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the last digit checks the others."""
    figures = F.reverse(F.split(number, ""))
    doubled = lambda x, i: F.when(i % 2 == 1, F.when(x.cast("int") > 4, x.cast("int") * 2 - 9).otherwise(x.cast("int") * 2)).otherwise(x.cast("int"))
    return F.aggregate(F.transform(figures, doubled), F.lit(0), lambda a, x: a + x) % 10 == 0


def valid(kind: str, found: Column) -> Column:
    """What a match must fulfil beside its pattern."""
    size = F.length(digits(found))
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda x: F.regexp_replace(x, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(size.between(12, 19), luhn(digits(found))).otherwise(False)
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def only_valid(kind: str) -> Column:
    return F.filter(kind, lambda x: valid(kind, x.found))


def likely(kind: str, found: Column) -> Column:
    """Whether a match can count at all: card numbers also with a wrong check digit."""
    return F.length(digits(found)).between(12, 19) if kind == "card" else valid(kind, found)


def _spans(kind: str, text: Column, pattern: str, needed: str) -> Column:
    none = F.expr("cast(array() as array<struct<start:int,end:int,found:string>>)")
    return F.when(F.contains(text, F.lit(needed)) & text.rlike(pattern), located(text, pattern, lambda x: likely(kind, x))).otherwise(none)


def find_candidates(docs: DataFrame) -> DataFrame:
    """doc_id and ``finds``: kind, start, end, whether strict, and the votes and shape of each find."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    rows = rows.select("doc_id", "text", *[_spans(k, text, STRICT[k], NEEDED[k]).alias(k) for k in KINDS], *[_spans("", text, p, "").alias(f"loose_{k}") for k, p in LOOSE.items()])
    # Card numbers with a wrong check digit are loose finds.
    shaped = F.filter("card", lambda x: F.length(digits(x.found)).between(13, 19) & ~valid("card", x.found))
    rows = rows.withColumn("loose_card", shaped)
    for kind in KINDS:
        rows = rows.withColumn(kind, only_valid(kind))

    def judged(kind: str, strict: bool):
        def one(x: Column) -> Column:
            before = F.substring(text, F.greatest(x.start - BEFORE + 1, F.lit(1)), F.least(x.start, F.lit(BEFORE)))
            known = {"email": x.found.rlike(KNOWN_ENDING), "card": digits(x.found).rlike(KNOWN_ISSUER), "phone": ~x.found.rlike(NO_REGION), "ip": ~x.found.rlike(r"^(0|127|255)\.")}[kind]
            context = F.when(before.rlike(CUES[kind]), 1).when(before.rlike(OTHER_CUES), -1).otherwise(0)
            return F.struct(F.lit(kind).alias("kind"), x.start.alias("start"), x.end.alias("end"), F.lit(strict).alias("strict"), F.array(F.lit(1 if strict else -1), F.when(known, 1).otherwise(-1), context).alias("votes"), F.least(x.end - x.start, F.lit(30)).alias("size"))

        return one

    strict = F.concat(*[F.transform(k, judged(k, True)) for k in KINDS])
    loose = F.concat(*[F.transform(f"loose_{k}", judged(k, False)) for k in ("email", "phone", "card")])
    rows = rows.select("doc_id", strict.alias("strict"), loose.alias("loose"))
    apart = F.filter("loose", lambda x: ~F.exists("strict", lambda s: (s.start < x.end) & (x.start < s.end)))
    return rows.select("doc_id", F.concat("strict", apart).alias("finds"))


def reliabilities(counts: list[Row], rounds: int = 50) -> dict[tuple, float]:
    """The chance that a find is personal data, by its kind and votes.

    ``counts`` has kind, votes (1, 0 for no opinion, -1) and how many finds had them.  Each round takes
    the chances to estimate how often each labeler votes right, then these to renew the chances.
    """
    right = [[0.8, 0.8] for _ in range(3)]  # of each labeler, on personal data and on other finds
    share: dict[str, float] = defaultdict(lambda: 0.5)
    chance: dict[tuple, float] = {}
    for _ in range(rounds):
        for r in counts:
            odds = math.log(share[r.kind] / (1 - share[r.kind]))
            for vote, (yes, no) in zip(r.votes, right, strict=True):
                odds += math.log(yes / (1 - no)) if vote > 0 else math.log((1 - yes) / no) if vote < 0 else 0
            chance[r.kind, tuple(r.votes)] = 1 / (1 + math.exp(-odds))
        for k in range(3):
            for side in (0, 1):
                weight = lambda r, s=side: r.n * abs(s - chance[r.kind, tuple(r.votes)])
                seen = sum(weight(r) for r in counts if r.votes[k])
                agreed = sum(weight(r) for r in counts if r.votes[k] == (-1 if side else 1))
                right[k][side] = min(0.99, max(0.51, (agreed + 8) / (seen + 10)))
        for kind in {r.kind for r in counts}:
            own = [r for r in counts if r.kind == kind]
            share[kind] = (sum(r.n * chance[kind, tuple(r.votes)] for r in own) + 1) / (sum(r.n for r in own) + 2)
    return chance


def _features(x: Column) -> Column:
    """What the classifier sees of a find."""
    votes = [F.concat(x.kind, F.lit(f" vote {k} "), F.get(x.votes, F.lit(k)).cast("string")) for k in range(3)]
    return F.array(*votes, F.concat(x.kind, F.lit(" size "), x.size.cast("string")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and spans for each row of ``docs`` (doc_id, text).

    Spans are ``kind:start:end`` in characters, the end exclusive, by start and then in the order of
    ``KINDS``.  The counts and the digest cover the strict finds, ``spans`` the added ones too.  A null
    text is empty, repeated rows are judged one by one, and other columns are ignored.
    """
    rows = find_candidates(docs).checkpoint()
    finds = rows.select(F.explode("finds").alias("x")).select("x.*")
    # At most 4 kinds with 27 votes each, and 40 features a kind.
    chance = reliabilities(finds.groupBy("kind", "votes").agg(F.count("*").alias("n")).collect())
    known = F.create_map(*[F.lit(v) for (kind, votes), p in (chance or {("", ()): 0.0}).items() for v in (f"{kind} {' '.join(map(str, votes))}", p)])
    weighed = finds.withColumn("chance", F.element_at(known, F.concat_ws(" ", "kind", F.col("votes").cast("array<string>"))))
    sums = weighed.select("kind", "chance", F.explode(F.concat(F.array("kind"), _features(F.struct("kind", "votes", "size")))).alias("feature")).groupBy("kind", "feature").agg(F.sum("chance").alias("yes"), F.count("*").alias("n")).collect()
    prior = {r.kind: r for r in sums if r.feature == r.kind}
    weight = {"": 0.0}
    for r in sums:
        yes, no = prior[r.kind].yes, prior[r.kind].n - prior[r.kind].yes
        weight[r.feature] = math.log((yes + 1) / (no + 1)) if r.feature == r.kind else math.log((r.yes + 1) / (yes + 2) * (no + 2) / (r.n - r.yes + 1))
    weights = F.create_map(*[F.lit(v) for pair in weight.items() for v in pair])
    odds = lambda x: F.aggregate(_features(x), F.element_at(weights, x.kind), lambda a, f: a + F.coalesce(F.element_at(weights, f), F.lit(0.0)))
    found = rows.select("doc_id", F.filter("finds", lambda x: x.strict | (odds(x) >= math.log(SURE / (1 - SURE)))).alias("finds"))

    place = lambda x: F.array_position(F.array(*map(F.lit, KINDS)), x.kind)
    ordered = F.array_sort(F.transform("finds", lambda x: F.struct(x.start.alias("start"), place(x).alias("place"), x.end.alias("end"), x.kind.alias("kind"), x.strict.alias("strict"))))
    found = found.select("doc_id", ordered.alias("finds"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ",")
    strict = F.filter("finds", lambda x: x.strict)
    count = lambda kind: F.size(F.filter("finds", lambda x: x.strict & (x.kind == kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(strict).cast("binary"), 256).alias("base_sha256"), joined(F.col("finds")).alias("spans"))
