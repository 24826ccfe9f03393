"""Rejecting texts whose statistics are outliers for their language and source.

Each text gives a vector of transformed statistics. For every language, and
then for every source within it, the centre and spread of those vectors are
estimated by minimum covariance determinant: start from medians, keep the three
quarters of the rows nearest to the centre, estimate anew, and repeat. Texts far
from the centre by Mahalanobis distance are rejected. Everything is plain
DataFrame work: counts, quantiles and sums by group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import settle

WHITE = r" \t\n\x0B\f\r"
SYMBOLS = r"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
#: Most words, in percent, that may stand in repeated windows.
MAX_REPEATED = 30

#: Part of the rows that the estimates rest on, and rounds of choosing them.
COVERAGE = 0.75
ROUNDS = 3
#: A source's estimate counts as its rows against so many rows of its language.
PRIOR_ROWS = 200
#: Chance of rejecting a text if the vectors were normally distributed.
REJECT_CHANCE = 1e-3

#: Name, value, and the least spread that counts: differences well below it say nothing.
FEATURES = (
    ("log_words", lambda c: F.log1p(c("n_words")), 0.5),
    ("word_length", lambda c: F.log1p(c("word_chars") / c("n_words")), 0.1),
    ("symbols", lambda c: F.sqrt(c("n_symbols") / c("word_chars")), 0.07),
    ("capitals", lambda c: F.sqrt(c("n_capitals") / c("word_chars")), 0.07),
    ("repeats", lambda c: F.sqrt(c("n_repeat_words") / c("n_words")), 0.15),
)


def _count_of(text: Column, chars: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{chars}]+", "")).cast("bigint")


def _pair_up(hashes: Column, step: int) -> Column:
    """Hash of each element with the one ``step`` places on; elements without one are left out."""
    paired = F.zip_with(hashes, F.slice(hashes, F.lit(step + 1), F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    return F.slice(paired, F.lit(1), F.greatest(F.size(hashes) - step, F.lit(0)))


def _covered(places: Column) -> Column:
    """Words covered by windows that start at the given places, in rising order."""
    gaps = F.zip_with(places, F.slice(places, F.lit(2), F.size(places)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts over the whole text of every row: doc_id, lang, source and the statistics.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts
    words in 8-word windows found twice or more. Null texts have no words.
    """
    base = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
                            F.coalesce("text", F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))
    split = base.withColumns({
        "words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{WHITE}]+")),
        "lines": F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{WHITE}]")),
        "n_symbols": _count_of(F.col("text"), SYMBOLS), "n_capitals": _count_of(F.col("text"), r"\p{Lu}"),
    }).drop("text")
    counted = split.select(
        "doc_id", "lang", "source", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"), "n_symbols", "n_capitals",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _pair_up(F.col("words"), 1).alias("hashes"))
    for step in (2, 4):
        counted = counted.withColumn("hashes", _pair_up(F.col("hashes"), step))
    # Only texts that repeat a window need the places of the repeated ones.
    ordered = F.when(F.size("hashes") > F.size(F.array_distinct("hashes")), F.sort_array(
        F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    counted = counted.withColumn("ordered", ordered).drop("hashes")
    same = F.zip_with("ordered", F.slice("ordered", F.lit(2), F.size("ordered")), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
    counted = counted.withColumn("as_next", same)
    both = F.zip_with("as_next", F.concat(F.array(F.lit(False)), F.col("as_next")), lambda a, b: F.coalesce(a, F.lit(False)) | b)
    counted = counted.withColumn("repeated", both)
    places = F.sort_array(F.filter(F.zip_with("ordered", "repeated", lambda o, r: F.when(r, o["i"])), lambda i: i.isNotNull()))
    counted = counted.withColumn("places", places).drop("ordered", "as_next", "repeated")
    return counted.withColumn("n_repeat_words", F.coalesce(_covered(F.col("places")), F.lit(0)).cast("bigint")).drop("places")


def _chi2_below(x: float, degrees: int) -> float:
    """Chance that a chi-squared number is at most ``x``."""
    term = total = 1 / math.gamma(degrees / 2 + 1)
    k = 1
    while term > 1e-17 * total:
        term *= (x / 2) / (degrees / 2 + k)
        total, k = total + term, k + 1
    return total * (x / 2) ** (degrees / 2) * math.exp(-x / 2)


def chi2_limit(chance: float, degrees: int) -> float:
    """The number that a chi-squared number stays below with the given chance."""
    low, high = 0.0, 200.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_below(middle, degrees) < chance else (low, middle)
    return high


def _whitening(cov: list[list[str]], groups: DataFrame) -> DataFrame:
    """Add w_i_j, the inverse Cholesky factor of the covariances in the columns that ``cov`` names."""
    p = len(cov)
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(cov[i][j])
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    for i in range(p):
        for j in range(i + 1):
            value = F.lit(1.0) if i == j else -sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            groups = groups.withColumn(f"w_{i}_{j}", value / F.col(f"l_{i}_{i}"))
    return groups


def squared_distance(p: int) -> Column:
    """Squared Mahalanobis distance of x_0.. to the centre m_0.. under the factor w_0_0.."""
    total = F.lit(0.0)
    for i in range(p):
        turned = sum((F.col(f"w_{i}_{j}") * (F.col(f"x_{j}") - F.col(f"m_{j}")) for j in range(i + 1)), F.lit(0.0))
        total = total + turned * turned
    return total


def robust_estimates(vectors: DataFrame, keys: list[str], floors: list[float], prior: DataFrame | None = None) -> DataFrame:
    """Centre m_i, covariance c_i_j and factor w_i_j of x_0.. for each group of ``keys``.

    ``prior`` has estimates for groups of the first key; each group's own
    estimate is averaged with it, with the weight of :data:`PRIOR_ROWS` rows, so
    that one rule serves groups of every size. The least spreads ``floors`` are
    added to the variances, so that no covariance is singular.
    """
    p = len(floors)
    pairs = [(i, j) for i in range(p) for j in range(i + 1)]
    cov = [[f"c_{i}_{j}" for j in range(i + 1)] for i in range(p)]
    # Scales the covariance of the nearest rows to that of all, for normal vectors.
    scale = COVERAGE / _chi2_below(chi2_limit(COVERAGE, p), p + 2)
    if prior is None:
        quartiles = vectors.groupBy(keys).agg(*(F.percentile_approx(f"x_{i}", [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i in range(p)))
        spread = lambda i: ((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349) ** 2 + floors[i] ** 2
        start = quartiles.select(*keys, *(F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(p)),
                                 *((spread(i) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, j in pairs))
    else:
        start = vectors.select(keys).distinct().join(prior.select(keys[0], *(f"m_{i}" for i in range(p)), *sum(cov, [])), keys[0])
    anchor = start if prior is not None else None
    estimate = settle(_whitening(cov, start), "text-centres")
    for _ in range(ROUNDS):
        placed = vectors.join(estimate.select(*keys, *(f"m_{i}" for i in range(p)), *(f"w_{i}_{j}" for i, j in pairs)), keys)
        placed = placed.select(*keys, *(f"x_{i}" for i in range(p)), squared_distance(p).alias("d"))
        limits = placed.groupBy(keys).agg(F.percentile_approx("d", COVERAGE, 1000).alias("limit"))
        near = placed.join(limits, keys).where("d <= limit")
        moments = near.groupBy(keys).agg(F.count("*").alias("n"), *(F.avg(f"x_{i}").alias(f"m_{i}") for i in range(p)),
                                         *(F.covar_pop(f"x_{i}", f"x_{j}").alias(f"s_{i}_{j}") for i, j in pairs))
        own = moments.select(*keys, "n", *(f"m_{i}" for i in range(p)),
                             *((F.col(f"s_{i}_{j}") * scale + (floors[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}") for i, j in pairs))
        if anchor is not None:
            names = [f"m_{i}" for i in range(p)] + sum(cov, [])
            both = own.join(anchor.select(*keys, *(F.col(c).alias(f"prior_{c}") for c in names)), keys)
            part = F.col("n") / (F.col("n") + PRIOR_ROWS)
            own = both.select(*keys, *((F.col(c) * part + F.col(f"prior_{c}") * (1 - part)).alias(c) for c in names))
        estimate = settle(_whitening(cov, own), "text-centres")
    return estimate


def judge_texts(documents: DataFrame, reject_chance: float = REJECT_CHANCE) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, distance) for every row.

    A text fails the base rules with under 20 words or with over 30 % of its
    words in repeated windows. The others are kept unless they lie too far from
    the centre of their language and source. Null and empty languages, and
    likewise sources, are one group. Repeated rows count and are judged each.
    """
    stats = text_statistics(documents).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    stats = settle(stats, "text-statistics")
    values = [value(F.col).alias(f"x_{i}") for i, (_, value, _) in enumerate(FEATURES)]
    passed = stats.where(~F.col("base_failed"))
    vectors, floors = passed.select("lang", "source", *values), [floor for _, _, floor in FEATURES]
    by_language = robust_estimates(vectors, ["lang"], floors)
    estimates = robust_estimates(vectors, ["lang", "source"], floors, by_language)
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    distances = passed.select(*counts, "lang", "source", *values).join(estimates, ["lang", "source"]).select(
        *counts, squared_distance(len(floors)).alias("distance"))
    judged = distances.withColumn("kept", F.col("distance") <= chi2_limit(1 - reject_chance, len(floors)))
    failed = stats.where("base_failed").select(*counts, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.unionByName(failed).select(*counts, "kept", "distance")
