"""Document quality rules: fixed limits, then robust multivariate outliers per language and source.

Every statistic comes from Spark's built-in functions. The minimum-covariance-determinant fit is a
handful of grouped aggregations over one narrow row per document: each step keeps the share of a group
that lies nearest to the current centre and takes its mean and covariance anew. Two starts run side by
side and the smaller determinant wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.llm.text import SEPARATORS
from orrery.session import reliable_checkpoint

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Transformed statistics and the least standard deviation that each is given. The floor keeps a group whose
#: central documents all share one value (no symbols, say) from calling every other value infinitely far.
FEATURES = {"x_word_length": 0.1, "x_symbols": 0.4, "x_capitals": 0.1, "x_dup_lines": 0.15, "x_repeats": 0.1}

#: Median of the chi-square law with as many degrees of freedom as FEATURES has entries.
CHI2_MEDIAN = 4.351


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` plus word, symbol, line and repetition counts of each whole text.

    Words are runs of non-separator characters. ``n_repeat_words`` counts words inside any 3-word window that
    occurs at least twice in the text. A null text has no words and counts of 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, "[ \\x09-\\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda s: F.translate(s, SEPARATORS, "") != "")
    base = docs.select(
        "*", words.alias("_words"), lines.alias("_lines"),
        F.length(F.translate(text, SEPARATORS, "")).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"), _count_of(text, CAPITALS).alias("n_capitals"))
    window = F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.struct(F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"),
                           i.alias("i")))
    ordered = base.select("*", F.when(F.size("_words") >= 3, F.sort_array(window)).alias("_w"))
    twice = F.filter(F.transform("_w", lambda x, k: F.when(
        F.coalesce(x["h"] == F.get("_w", k - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get("_w", k + 1)["h"], F.lit(False)), x["i"])), lambda i: i.isNotNull())
    covered = F.aggregate(
        F.sort_array(twice), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(i, a["end"])).alias("n"), (i + 3).alias("end")))["n"]
    return ordered.select(
        *[F.col(c) for c in docs.columns],
        F.size("_words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_capitals",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _features() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "x_word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "x_symbols": F.log1p(100 * F.col("n_symbols") / words),
        "x_capitals": F.sqrt(F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1))),
        "x_dup_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "x_repeats": F.col("n_repeat_words") / words,
    }


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def _pools(rows: DataFrame, least: int) -> DataFrame:
    """Name the ``pool`` of each language and source: themselves, or a wider group where they hold under ``least`` rows."""
    sizes = rows.groupBy("_lang", "_source").agg(F.count("*").alias("_n"))
    small = F.sum(F.when(F.col("_n") < least, F.col("_n"))).over(Window.partitionBy("_lang"))
    pool = (F.when(F.col("_n") >= least, F.to_json(F.struct("_lang", "_source")))
            .when(small >= least, F.to_json(F.struct("_lang"))).otherwise("rest"))
    named = sizes.select("_lang", "_source", "_n", pool.alias("pool"))
    total = F.sum("_n").over(Window.partitionBy("pool"))
    return named.withColumn("_total", total).where(F.col("_total") >= least).select("_lang", "_source", "pool")


def _shape(moments: DataFrame) -> DataFrame:
    """Replace covariances ``c_i_j`` by their Cholesky factor ``l_i_j``; add the log determinant."""
    floors = list(FEATURES.values())
    out = moments
    for i, j in _pairs():
        rest = F.col(f"c_{i}_{j}") + (floors[i] ** 2 if i == j else 0.0)
        for k in range(j):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        out = out.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    det = sum((F.log(f"l_{i}_{i}") for i in range(len(FEATURES))), F.lit(0.0))
    return out.withColumn("log_det", det).drop(*[f"c_{i}_{j}" for i, j in _pairs()])


def _with_distance(rows: DataFrame, fits: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Squared Mahalanobis distance ``d2`` of each row to its group's fit, by forward substitution."""
    out = rows.join(fits, on, how)
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"_z{j}")
        out = out.withColumn(f"_z{i}", rest / F.col(f"l_{i}_{i}"))
    d2 = sum((F.col(f"_z{i}") * F.col(f"_z{i}") for i in range(len(FEATURES))), F.lit(0.0))
    return out.select(*rows.columns, *[c for c in fits.columns if c == "scale"], d2.alias("d2"))


def fit_min_covariance(rows: DataFrame, support: float = 0.75, steps: int = 4) -> DataFrame:
    """Minimum-covariance-determinant centre and shape of each ``pool`` over the FEATURES columns.

    ``support`` is the share of a group that the estimate rests on; up to the rest may be outliers of any kind.
    Aggregations are partial before each shuffle, so a pool with most of the rows costs no single task more.
    Returns one row per pool: centre ``m_i``, Cholesky factor ``l_i_j``, ``log_det`` and ``scale``, which brings
    the median squared distance to that of a normal law.
    """
    names, on = list(FEATURES), ["pool", "start"]
    starts = rows.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    zero = {f"c_{i}_{j}": F.lit(0.0) for i, j in _pairs() if i != j}
    quartiles = [F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, x in enumerate(names)]
    robust = rows.groupBy("pool").agg(*quartiles).select(
        "pool", F.lit(0).alias("start"), *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(len(names))],
        *[F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, 2).alias(f"c_{i}_{i}") for i in range(len(names))]
    ).withColumns(zero)

    def moments(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in _pairs()])

    classical = moments(rows, ["pool"]).withColumn("start", F.lit(1))
    fits = reliable_checkpoint(_shape(robust.unionByName(classical)))
    for _ in range(steps):
        near = _with_distance(starts, fits, on)
        cut = near.groupBy(*on).agg(F.percentile_approx("d2", support, 1000).alias("_cut"))
        fits = reliable_checkpoint(_shape(moments(near.join(cut, on).where("d2 <= _cut"), on)))
    best = fits.groupBy("pool").agg(F.min_by("start", F.struct("log_det", "start")).alias("start"))
    best = fits.join(best, on).drop("start")
    scale = _with_distance(rows, best, ["pool"]).groupBy("pool").agg(
        (F.percentile_approx("d2", 0.5, 1000) / CHI2_MEDIAN).alias("scale"))
    return best.join(scale, "pool")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", min_words: int = 50, max_repeat_percent: int = 50,
                  max_distance: float = 25.0, min_group: int = 60) -> DataFrame:
    """One row per input row: id, text statistics, ``base_failed``, robust ``distance`` and ``kept``.

    A text fails the base rules with under ``min_words`` words or over ``max_repeat_percent`` percent of them
    repeated. Of the others, those further than ``max_distance`` (in standard deviations) from the robust
    centre of their language and source are rejected. Null languages and sources form groups of their own.
    Groups under ``min_group`` rows are pooled by language, then together; a pool that is still smaller gives no
    verdict, and its rows stay. A null or empty text has no words and fails. Other columns are not read.
    """
    named = docs.select(F.col(id_col), F.col(text_col).alias("_text"),
                        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("_lang"),
                        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("_source"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    stats = text_statistics(named, id_col, "_text").drop("_text").withColumn("base_failed", failed)
    stats = reliable_checkpoint(stats.withColumns(_features()))
    usable = stats.where(~F.col("base_failed"))
    pools = reliable_checkpoint(_pools(usable, min_group))
    fits = fit_min_covariance(usable.join(pools, ["_lang", "_source"]).select("pool", *FEATURES))
    judged = _with_distance(stats.join(pools, ["_lang", "_source"], "left"), fits, ["pool"], "left")
    distance = F.sqrt(F.col("d2") / F.col("scale"))
    return judged.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        distance.alias("distance"),
        (~F.col("base_failed") & F.coalesce(distance <= max_distance, F.lit(True))).alias("kept"))
