"""Finding and masking personal data with column expressions only.

Fixed patterns find plain cases. They miss values that run together, such as two card
numbers with a space between. Further generators propose a span wherever one can begin,
so proposals may overlap; boosted trees score each by its format and its surroundings.
Those above a calibrated threshold are added, the best of overlapping ones first.

A proposal is described by a few yes-or-no features, so all proposals of a corpus
come down to a count for each combination. The trees are grown from these counts,
whatever the size of the corpus, and a score is looked up by combination.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Each pattern can begin only where a leftmost search would, which spares the search from
# starting again inside a long run; possessive repeats keep its stack flat.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9])(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSALS = {
    "ip": r"(?=[0-9])(?<![0-9])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![0-9])",
    "card": r"(?=[0-9])(?<![0-9])(?:[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}|[0-9]{12,19})(?![0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
}
SMALLEST_PRECISION = 0.9
ROUNDS, RATE = 30, 0.5

_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""
    places = F.sequence(F.lit(1), F.length(digits))
    doubled = lambda i: F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    total = F.aggregate(places, F.lit(0), lambda sum_, i: sum_ + doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0))
    return total % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^0*{_BYTE}\.0*{_BYTE}\.0*{_BYTE}\.0*{_BYTE}$"),
        "card": F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(F.lit(False)),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _matches(
    text: Column,
    pattern: str,
    describe: Callable[[Column, Column, Column], list[Column]],
    keep: Callable[[Column], Column],
    overlapping: bool = False,
) -> Column:
    """Matches of a pattern as structs of start, end and what ``describe(value, before, after)`` gives.

    With ``overlapping``, there is one for each place where the pattern matches; no two such
    places may be neighbours, and ``after`` is a single character.
    """
    # Looking ahead for the value and taking one character leaves the rest to the next match.
    search = rf"(?=({pattern})([\s\S]?))[\s\S]" if overlapping else pattern
    extracted = lambda group: F.regexp_extract_all(text, F.lit(search), F.lit(group))
    found = [F.split(text, search, -1).alias("gaps"), extracted(int(overlapping)).alias("hits")]
    parts = F.array(F.struct(*found, *([extracted(2).alias("next")] if overlapping else [])))
    taken = lambda hit: F.lit(1) if overlapping else F.length(hit)

    def placed(found: Column) -> Column:
        rows = F.transform(
            found["hits"],
            lambda hit, i: F.struct(hit.alias("hit"), found["gaps"][i].alias("before"), (found["next"][i] if overlapping else found["gaps"][i + 1]).alias("after")),
        )

        def row(at: Column, x: Column) -> Column:
            start = at + F.length(x["before"])
            return F.struct(start.alias("start"), (start + F.length(x["hit"])).alias("end"), *describe(x["hit"], x["before"], x["after"]))

        nothing = F.filter(F.transform(F.slice(rows, 1, 1), lambda x: row(F.lit(0), x)), lambda _: F.lit(False))
        return F.aggregate(
            rows,
            F.struct(F.lit(0).alias("at"), nothing.alias("out")),
            lambda state, x: F.struct(
                (state["at"] + F.length(x["before"]) + taken(x["hit"])).alias("at"),
                F.when(keep(x["hit"]), F.concat(state["out"], F.array(row(state["at"], x)))).otherwise(state["out"]).alias("out"),
            ),
            lambda state: state["out"],
        )

    return F.transform(parts, placed)[0]


def base_spans(text: Column, kind: str) -> Column:
    """Valid matches of a kind's fixed pattern: array of (start, end, kind), in code points, end exclusive."""
    return _matches(text, PATTERNS[kind], lambda *_: [F.lit(KINDS.index(kind)).alias("kind")], lambda hit: _is_valid(kind, hit))


def _judged_spans(text: Column, kind: str) -> Column:
    """Matches of a kind's fixed pattern that are valid or long enough to hold a proposal and more."""
    return _matches(
        text,
        PATTERNS[kind],
        lambda hit, *_: [F.lit(KINDS.index(kind)).alias("kind"), _is_valid(kind, hit).alias("valid")],
        lambda hit: _is_valid(kind, hit) | (F.length(hit) > 11),
    )


def _proposals(text: Column) -> Column:
    """Proposed spans with their features as the bits of a number."""

    def features(kind: str) -> Callable[[Column, Column, Column], list[Column]]:
        def describe(value: Column, before: Column, after: Column) -> list[Column]:
            last, next_ = F.substring(before, -1, 1), F.substring(after, 1, 1)
            bits = [
                _is_valid(kind, value),
                F.lit(kind == "card"),
                F.lit(kind == "phone"),
                last.rlike(r"[\pL\pN_./=-]"),
                next_.rlike(r"[\pL\pN_/=-]"),
                value.rlike("[ ()-]"),
                F.length(_digits(value)).isin(10, 11, 15, 16),
                F.lit(kind == "card") & value.rlike("^[3-6]"),  # as most card networks' numbers begin
            ]
            code = sum((bit.cast("int") * 2**i for i, bit in enumerate(bits)), F.lit(0))
            return [F.lit(KINDS.index(kind)).alias("kind"), code.alias("code")]

        return describe

    return F.concat(*(_matches(text, pattern, features(kind), lambda _: F.lit(True), overlapping=True) for kind, pattern in PROPOSALS.items()))


FEATURES = 8


def boosted_scores(counts: dict[int, tuple[int, int]]) -> dict[int, float]:
    """Probability for each combination of features, by gradient boosting of trees with two levels.

    ``counts`` has the number of proposals that are not and that are personal data.
    """
    margin = dict.fromkeys(counts, 0.0)
    chance = lambda code: 1 / (1 + math.exp(-margin[code]))

    def leaf(codes: list[int]) -> tuple[float, float]:
        gradient = sum(counts[c][1] - sum(counts[c]) * chance(c) for c in codes)
        weight = sum(sum(counts[c]) * chance(c) * (1 - chance(c)) for c in codes) + 1.0
        return gradient**2 / weight, gradient / weight

    def split(codes: list[int]) -> tuple[list[int], list[int]]:
        sides = [([c for c in codes if not c >> i & 1], [c for c in codes if c >> i & 1]) for i in range(FEATURES)]
        return max(sides, key=lambda side: leaf(side[0])[0] + leaf(side[1])[0])

    for _ in range(ROUNDS):
        leaves = [part for half in split(list(counts)) for part in split(half)]
        steps = [(codes, leaf(codes)[1]) for codes in leaves]
        for codes, step in steps:
            for code in codes:
                margin[code] += RATE * step
    return {code: chance(code) for code in counts}


def learn_proposals(docs: DataFrame, *, text_col: str = "text") -> list[int]:
    """The combinations of features whose proposals count as personal data.

    Proposals that a fixed pattern confirms are the positive examples. A part of a longer
    match is no example: the pattern judged the whole, and values that run together would
    count as wrong. The threshold is the lowest at which at least nine in ten of the
    accepted examples are confirmed, and no combination is accepted that is more likely
    not personal data. The most likely combinations come first.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    known = F.concat(*(_judged_spans(text, kind) for kind in PROPOSALS))
    found = docs.where(text.rlike("[0-9]{2}")).select(_proposals(text).alias("proposals"), known.alias("known"))
    rows = found.select(F.explode("proposals").alias("p"), "known")
    same = lambda k: (k["start"] == F.col("p.start")) & (k["end"] == F.col("p.end"))
    around = lambda k: (k["start"] <= F.col("p.start")) & (k["end"] >= F.col("p.end")) & ~same(k)
    is_kind = lambda k: k["kind"] == F.col("p.kind")
    rows = rows.select(
        F.col("p.code").alias("code"),
        F.exists("known", lambda k: is_kind(k) & k["valid"] & same(k)).cast("long").alias("good"),
        (~F.exists("known", lambda k: is_kind(k) & around(k))).cast("long").alias("judged"),
    )
    totals = rows.groupBy("code").agg(F.sum("judged").alias("judged"), F.sum("good").alias("good")).collect()
    counts = {r.code: (r.judged - r.good, r.good) for r in sorted(totals)}
    accepted: list[int] = []
    wrong = right = 0
    ranked = sorted(boosted_scores(counts).items(), key=lambda item: (-item[1], -item[0]))
    for i, (code, score) in enumerate(ranked):
        wrong, right = wrong + counts[code][0], right + counts[code][1]
        if score > 0.5 and right >= SMALLEST_PRECISION * (wrong + right):
            accepted = [c for c, _ in ranked[: i + 1]]
    return accepted


def _best_apart(proposals: Column, accepted: list[int]) -> Column:
    """Accepted proposals without those that overlap a better one of their kind, or an earlier one as good."""
    ranks = F.array(*map(F.lit, accepted))
    ranked = F.transform(proposals, lambda p: F.struct(F.array_position(ranks, p["code"]).alias("rank"), p["start"], p["end"], p["kind"]))
    ranked = F.array_sort(F.filter(ranked, lambda p: p["rank"] > 0))
    clash = lambda p, q: (p["kind"] == q["kind"]) & (p["start"] < q["end"]) & (q["start"] < p["end"])
    return F.aggregate(
        ranked,
        F.filter(ranked, lambda _: F.lit(False)),
        lambda best, p: F.when(F.exists(best, lambda q: clash(p, q)), best).otherwise(F.concat(best, F.array(p))),
    )


def with_spans(docs: DataFrame, accepted: list[int], *, text_col: str = "text") -> DataFrame:
    """Add ``base`` and ``spans``: sorted arrays of (start, kind, end), kinds numbered as in ``KINDS``.

    ``spans`` holds the base ones and accepted proposals that overlap none of them; of
    proposals of one kind that overlap, the one with the better score. ``accepted`` has the
    best combinations first. A null text has none. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    ordered = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    nothing = F.slice(base_spans(F.lit("1.1.1.1"), "ip"), 1, 0)
    holds = {"email": text.contains("@"), "phone": text.contains("+"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9][ -]?[0-9]")}
    base = F.concat(*(F.when(holds[kind], base_spans(text, kind)).otherwise(nothing) for kind in KINDS))
    with_base = docs.withColumn("base", ordered(base))
    apart = lambda p: ~F.exists("base", lambda b: (b["start"] < p["end"]) & (p["start"] < b["end"]))
    if not accepted:
        return with_base.withColumn("spans", F.col("base"))
    added = F.when(holds["card"], _best_apart(F.filter(_proposals(text), apart), accepted))
    added = F.coalesce(ordered(added), F.slice("base", 1, 0))
    return with_base.withColumn("spans", F.array_sort(F.array_union("base", added)))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one mark."""
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(
        spans,
        start,
        lambda state, s: F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(
                s["start"] >= state["at"],
                F.concat(state["parts"], F.array(F.substring(text, state["at"] + 1, s["start"] - state["at"]), names[s["kind"]])),
            )
            .otherwise(state["parts"])
            .alias("parts"),
        ),
        lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))),
    )
