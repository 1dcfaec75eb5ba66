"""Reject documents whose text statistics are outliers among their own language and source.

Simple counts are taken from every text. Their transformed values form a short vector; for
each group a minimum-covariance-determinant estimate is found by concentration steps: keep
the three quarters of the documents nearest to the current centre, refit centre and
covariance on them, repeat. Documents far from the centre in Mahalanobis distance go.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.columns import packed, persisted, space_separated_words

#: Words in the windows that are searched for repeats.
REPEAT_WINDOW = 5
#: Share of a group's documents that the estimate rests on.
SUPPORT = 0.75
CONCENTRATION_STEPS = 4
#: Transformed statistics, each with the spread that counts as ordinary in any corpus. It
#: keeps a covariance from collapsing where most documents have the same value.
FEATURES = {
    "word_length": ("ln((word_chars + 100) / (n_words + 20))", 0.08),
    "symbols": ("sqrt(n_symbols / (n_words + 20))", 0.10),
    "repeats": ("sqrt(n_repeat_words / (n_words + 20))", 0.15),
    "dup_lines": ("sqrt(n_dup_lines / (n_lines + 5))", 0.15),
}
_NAMES = list(FEATURES)
#: Median of the chi-squared distribution with as many degrees of freedom as there are features.
_CHI2_MEDIAN = len(FEATURES) * (1 - 2 / (9 * len(FEATURES))) ** 3
SYMBOLS = "#*$%&|<>"


def _joined(left: str, right: str, shift: int) -> Column:
    """Hash each element of ``left`` with the element of ``right`` that stands ``shift`` places later."""
    shared = F.greatest(F.size(right) - shift, F.lit(0))
    return F.zip_with(F.slice(left, 1, shared), F.slice(right, shift + 1, shared), lambda a, b: F.xxhash64(a, b))


def text_statistics(documents: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Counts over each whole text: words, their characters, symbols, repeated lines and words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line; ``n_repeat_words`` counts
    words inside five-word windows that occur at least twice in the text. Null text gives zeros.
    """
    body = F.coalesce(documents[text], F.lit(""))
    without_symbols = reduce(lambda column, symbol: F.replace(column, F.lit(symbol), F.lit("")), SYMBOLS, body)
    n_symbols = F.when(body.rlike(f"[{SYMBOLS}]"), F.length(body) - F.length(without_symbols)).otherwise(0)
    shown = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    counted = documents.select(
        packed(documents, carry).alias("document"), space_separated_words(documents[text]).alias("words"),
        n_symbols.cast("long").alias("n_symbols"), shown.alias("lines"))
    counted = counted.select(
        "document", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("singles"))
    # Hashes of two, four and then five words, each from two shorter ones. Most texts repeat
    # no four words and need nothing more.
    counted = counted.withColumn("windows", _joined("singles", "singles", 1))
    counted = counted.withColumn("windows", _joined("windows", "windows", 2))
    counted = counted.withColumn("windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.col("windows")))
    counted = counted.withColumn("windows", _joined("windows", "singles", 4)).drop("singles")
    counted = counted.withColumn("windows", F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("at")))))
    repeated = F.filter("windows", lambda x, i: (x["w"] == F.get("windows", i - 1)["w"]).eqNullSafe(True)
                        | (x["w"] == F.get("windows", i + 1)["w"]).eqNullSafe(True))
    starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("total"), F.lit(0).alias("upto")), lambda a, at: F.struct(
        (a["total"] + at + REPEAT_WINDOW - F.greatest(at, a["upto"])).alias("total"), (at + REPEAT_WINDOW).alias("upto")),
        lambda a: a["total"])
    return counted.select("document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines",
                          F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _squared_distance() -> Column:
    """Mahalanobis distance from ``centre`` by forward substitution with the Cholesky factor ``factor``."""
    solved: dict[str, Column] = {}
    for i, name in enumerate(_NAMES):
        rest = F.col(name) - F.col("centre")[name]
        for j, earlier in enumerate(_NAMES[:i]):
            rest = rest - F.col("factor")[f"l{i}{j}"] * solved[earlier]
        solved[name] = rest / F.col("factor")[f"l{i}{i}"]
    return sum((value * value for value in solved.values()), F.lit(0.0))


def _with_factor(moments: DataFrame) -> DataFrame:
    """Add the Cholesky factor of each group's covariance, one column after the other."""
    for i, _ in enumerate(_NAMES):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            value = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}")
            moments = moments.withColumn(f"l{i}{j}", value)
    factor = F.struct(*[f"l{i}{j}" for i in range(len(_NAMES)) for j in range(i + 1)])
    return moments.select("group", "centre", factor.alias("factor"))


def _refit(near: DataFrame) -> DataFrame:
    """Centre and covariance of each group's documents, widened by the ordinary spreads."""
    covariances = [(F.covar_pop(_NAMES[i], _NAMES[j]) + (FEATURES[_NAMES[i]][1] ** 2 if i == j else 0.0)).alias(f"c{i}{j}")
                   for i in range(len(_NAMES)) for j in range(i + 1)]
    return _with_factor(near.groupBy("group").agg(F.struct(*[F.avg(x).alias(x) for x in _NAMES]).alias("centre"), *covariances))


def _nearness(distance: Column) -> Column:
    """Logarithm of a distance in steps of 1/64, so exact percentiles need few distinct values."""
    return F.round(F.log(distance + 1e-6) * 64)


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Centre and scaled covariance factor of each ``group`` in ``vectors`` (one row a document).

    What is found per group is written before it is joined back. So Spark knows how small it is and sends it to
    the documents, instead of bringing all documents of a group together.
    """
    medians = vectors.groupBy("group").agg(F.struct(
        *[F.percentile(F.round(F.col(x) * 256), F.lit(0.5)).alias(x) for x in _NAMES]).alias("medians"))
    start = F.struct(*[(F.col("medians")[x] / 256).alias(x) for x in _NAMES]).alias("centre")
    factor = F.struct(*[F.lit(FEATURES[_NAMES[i]][1] if i == j else 0.0).alias(f"l{i}{j}")
                        for i in range(len(_NAMES)) for j in range(i + 1)]).alias("factor")
    estimate = persisted(medians.select("group", start, factor), "quality-medians")
    for _ in range(CONCENTRATION_STEPS):
        placed = vectors.join(estimate, "group").withColumn("nearness", _nearness(_squared_distance()))
        limits = persisted(placed.groupBy("group").agg(F.percentile("nearness", F.lit(SUPPORT)).alias("limit")), "quality-limits")
        near = placed.drop("centre", "factor").join(limits, "group").where("nearness <= limit")
        estimate = persisted(_refit(near), "quality-estimate")
    placed = vectors.join(estimate, "group").withColumn("nearness", _nearness(_squared_distance()))
    # The nearest documents understate the spread; set the median distance to its expected value.
    scale = placed.groupBy("group").agg(F.greatest(F.exp(F.percentile("nearness", F.lit(0.5)) / 64) / _CHI2_MEDIAN,
                                                   F.lit(1.0)).alias("scale"))
    return persisted(estimate.join(scale, "group"), "quality-scales")


def apply_quality_rules(documents: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source"),
                        limit: float = 22.0, carry: list[str] | None = None) -> DataFrame:
    """Judge every document by fixed rules and by its distance from its group.

    ``base_failed`` marks texts of fewer than ten words or with over a fifth of their words in
    repeated windows. The others are ``kept`` while their squared Mahalanobis distance from
    the robust centre of their ``groups`` values is at most ``limit``.

    Returns one row per input row: ``document`` (the ``carry`` columns, default all, as a
    struct), the counts of :func:`text_statistics`, ``base_failed``, ``distance`` and ``kept``. Null text
    fails the base rules; null group values form a group of their own; a group without other
    documents keeps them all.
    """
    group = F.to_json(F.array(*[documents[name].cast("string") for name in groups]))
    rows = documents.select(documents[text].alias("text"), packed(documents, carry).alias("document"), group.alias("group"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = persisted(text_statistics(rows, carry=["document", "group"]).select(
        "document.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), *[F.expr(expression).alias(name) for name, (expression, _) in FEATURES.items()]),
        "quality-statistics")
    estimates = robust_estimates(judged.where(~F.col("base_failed")).select("group", *_NAMES))
    distance = _squared_distance() / F.col("scale")
    return (judged.join(estimates, "group", "left")
            .select("document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    distance.alias("distance"),
                    (~F.col("base_failed") & F.coalesce(distance <= limit, F.lit(True))).alias("kept")))
