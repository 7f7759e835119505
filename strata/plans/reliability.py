"""The likeliest code per company when none of the three sources is taken as right.

Each source is assumed to name a company's true code with a rate of its own and any other code with
equal chance otherwise, independently of the other sources. Expectation-maximisation finds the rates
from how often the sources agree. Only the *pattern* of agreement matters for that (who has a code,
and who names the same one). There are fourteen patterns, so the companies are counted once and the
repeated steps run on those counts, whatever the size of the tables.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.io import inline_rows

#: Profile column of each source; of equally likely codes the first source's wins.
SOURCES = {"manual": "manual_primary", "registry": "registry_primary", "predicted": "predicted_top"}
NO_CODE = "-"
FIRST_GUESS = 0.8

RELIABILITY = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("companies", T.LongType()),
        T.StructField("right_share", T.DoubleType()),
    ]
)


def _votes(profile: DataFrame) -> DataFrame:
    """Companies with any code: ``codes`` in the order of the sources, and their ``pattern``.

    A pattern has one character per source: the place of the first source that names the same code.
    """
    codes = [F.when(F.col(c) != "", F.col(c)) for c in SOURCES.values()]
    places = []
    for i, code in enumerate(codes):
        place = F.when(code.isNull(), NO_CODE)
        for j, earlier in enumerate(codes[:i]):
            place = place.when(code == earlier, str(j))
        places.append(place.otherwise(str(i)))
    votes = profile.select("company_id", F.array(*codes).alias("codes"), F.concat(*places).alias("pattern"))
    return votes.where(F.col("pattern") != NO_CODE * len(SOURCES))


def code_chances(pattern: str, rates: list[float], n_codes: int) -> dict[str, float]:
    """How likely each code named in a pattern is the true one; the rest of 1 is for codes nobody named."""
    others = max(n_codes - 1, 1)
    voters = [(place, rate) for place, rate in zip(pattern, rates) if place != NO_CODE]
    named = {
        code: prod(rate if place == code else (1 - rate) / others for place, rate in voters)
        for code in sorted({place for place, _ in voters})
    }
    unnamed = max(n_codes - len(named), 0) * prod((1 - rate) / others for _, rate in voters)
    total = sum(named.values()) + unnamed
    return {code: weight / total for code, weight in named.items()}


def learn_rates(patterns: dict[str, int], n_codes: int, tolerance: float = 1e-10) -> list[float]:
    """Each source's rate of true codes, from the number of companies per pattern.

    Companies with one code say nothing about rates. A source that never meets another one keeps
    the first guess.
    """
    shared = {p: n for p, n in patterns.items() if len(p.replace(NO_CODE, "")) > 1}
    rates = [FIRST_GUESS] * len(SOURCES)
    for _ in range(10_000):
        right, seen = [0.0] * len(rates), [0] * len(rates)
        for pattern, n in shared.items():
            chances = code_chances(pattern, rates, n_codes)
            for i, place in enumerate(pattern):
                if place != NO_CODE:
                    right[i] += n * chances[place]
                    seen[i] += n
        before, rates = rates, [r / s if s else FIRST_GUESS for r, s in zip(right, seen)]
        if max(abs(a - b) for a, b in zip(before, rates)) < tolerance:
            break
    return rates


def _learn(votes: DataFrame) -> tuple[dict[str, int], list[float], int]:
    patterns = {r.pattern: r.n for r in votes.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_codes = votes.select(F.explode("codes").alias("code")).agg(F.count_distinct("code").alias("n")).first().n
    return patterns, learn_rates(patterns, n_codes), n_codes


def source_reliability(profile: DataFrame) -> DataFrame:
    """Per source the companies it has a code for and the estimated share of right ones.

    ``profile`` is read twice, so pass a stored table.
    """
    patterns, rates, _ = _learn(_votes(profile))
    companies = [sum(n for p, n in patterns.items() if p[i] != NO_CODE) for i in range(len(SOURCES))]
    return inline_rows(profile.sparkSession, zip(SOURCES, companies, rates), RELIABILITY)


def _by_pattern(values: dict[str, object], kind: str) -> Column:
    pairs = [F.lit(x) for pair in values.items() for x in pair]
    return F.create_map(*pairs)[F.col("pattern")] if pairs else F.lit(None).cast(kind)


def likeliest_codes(profile: DataFrame) -> DataFrame:
    """One row per company with any code: its likeliest ``code``, the ``probability`` that it is the
    true one, and ``named_by``, the sources that name it.

    An empty code counts as none. ``profile`` is read three times, so pass a stored table.
    """
    votes = _votes(profile)
    patterns, rates, n_codes = _learn(votes)
    best = {}
    for pattern in patterns:
        chances = code_chances(pattern, rates, n_codes)
        best[pattern] = max(chances.items(), key=lambda c: c[1])
    named_by = {p: ",".join(s for s, place in zip(SOURCES, p) if place == code) for p, (code, _) in best.items()}
    return votes.select(
        "company_id",
        F.get("codes", _by_pattern({p: int(code) for p, (code, _) in best.items()}, "int")).alias("code"),
        _by_pattern({p: chance for p, (_, chance) in best.items()}, "double").alias("probability"),
        _by_pattern(named_by, "string").alias("named_by"),
    )
