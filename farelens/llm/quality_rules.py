"""Quality rules: fixed limits on a text's statistics, then robust outliers per language and source.

The statistics of every document become four smoothed rates. For each language and source, a
minimum-covariance-determinant estimate finds the centre and spread of the half or more of the
documents that lie closest together, so junk does not widen what counts as usual. It is sought from
several starts, each refined until its determinant no longer falls, and the smallest one is taken. A
document whose Mahalanobis distance from its group's centre is beyond the limit is rejected.

Everything is built-in Spark expressions; the rows are read by aggregations only, and a group of
any size is one row of sums per task in the shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.text import words
from farelens.session import run_folder
from farelens.sources.tables import write_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

# Rates are taken as if every text had this many more words of an ordinary kind, so that a short
# text is not extreme for one odd word.
PSEUDO_WORDS = 50
PSEUDO_WORD_LENGTH = 5
RATES = ("word_length", "symbol_rate", "line_repeats", "word_repeats")
# Spread that is added to a group's own: differences this small never matter, even where most
# documents of a group have exactly the same rate.
LEAST_SPREAD = (0.03, 0.15, 0.15, 0.15)

CORE_SHARE = 0.75  # the share of a group that the covariance is fitted to
# A normal sample's covariance is this much larger than that of its closest 75 % (4 dimensions).
CORE_TO_ALL = 1.94
DRAWN_STARTS = 2  # starts from a drawn part of a group, beside its quartiles and the whole group
DRAWN_PART = 8  # one document in so many
MOST_STEPS = 12
SETTLED = 0.01  # a smaller fall of the determinant's logarithm ends the search
MAX_DISTANCE = 7.0

GROUP = ["group_lang", "group_source"]
PAIRS = [(i, j) for i in range(len(RATES)) for j in range(i, len(RATES))]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, group_lang, group_source`` and the base statistics of every text.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters of ``#*$%&|<>``;
    ``n_dup_lines``: lines with a word that equal an earlier line; ``n_repeat_words``: words inside
    5-word windows that occur twice or more in the text. A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    no_positions = F.array().cast("array<int>")
    base = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        F.coalesce("lang", F.lit("")).alias("group_lang"),
        F.coalesce("source", F.lit("")).alias("group_source"),
        words(F.col("text")).alias("words"),
        (F.length(text) - F.length(F.translate(text, " \t\n\x0b\f\r", ""))).alias("spaces"),
        F.length(text).alias("chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    n = F.size("words")
    # windows as (hash, position), sorted, so that equal windows are neighbours
    windows = base.withColumn("windows", F.when(n > WINDOW, F.transform(
        F.sequence(F.lit(1), n - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice("words", i, WINDOW)))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.withColumn("ordered", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, j: F.coalesce(F.get("ordered", j)["h"] == x["h"], F.lit(False))
    placed = ordered.withColumn("places", F.coalesce(F.sort_array(F.transform(
        F.filter("ordered", lambda x, j: same(x, j - 1) | same(x, j + 1)),
        lambda x: x["i"])), no_positions))
    covered = F.transform("places", lambda x, j: F.least(
        F.lit(WINDOW), F.coalesce(F.get("places", j + 1) - x, F.lit(WINDOW))))
    return placed.select(
        "doc_id", "text_hash", *GROUP, n.cast("bigint").alias("n_words"),
        (F.col("chars") - F.col("spaces")).cast("bigint").alias("word_chars"),
        F.col("n_symbols").cast("bigint"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n_repeat_words"))


def with_rates(stats: DataFrame) -> DataFrame:
    """The statistics with the smoothed logarithmic rates that distances are measured on."""
    n = F.col("n_words") + PSEUDO_WORDS
    return stats.withColumns({
        "word_length": F.log((F.col("word_chars") + PSEUDO_WORDS * PSEUDO_WORD_LENGTH) / n),
        "symbol_rate": F.log1p(10 * F.col("n_symbols") / n),
        "line_repeats": F.log1p(50 * F.col("n_dup_lines") / n),
        "word_repeats": F.log1p(10 * F.col("n_repeat_words") / n)})


def _factor(i: int, j: int) -> str:
    return f"factor_{i}{j}"


def _with_cholesky(estimates: DataFrame) -> DataFrame:
    """Adds the lower Cholesky factor of the covariances ``cov_ij``, one column an entry."""
    for j in range(len(RATES)):
        for i in range(j, len(RATES)):
            rest = reduce(lambda a, k: a - F.col(_factor(i, k)) * F.col(_factor(j, k)), range(j),
                          F.col(f"cov_{j}{i}"))
            estimates = estimates.withColumn(
                _factor(i, j), F.sqrt(rest) if i == j else rest / F.col(_factor(j, j)))
    return estimates


def _squared_distance() -> Column:
    """Mahalanobis distance, squared, by forward substitution in the Cholesky factor."""
    solved: list[Column] = []
    for i, rate in enumerate(RATES):
        rest = reduce(lambda a, k: a - F.col(_factor(i, k)) * solved[k], range(i),
                      F.col(rate) - F.col(f"centre_{i}"))
        solved.append(rest / F.col(_factor(i, i)))
    return reduce(lambda a, b: a + b, [x * x for x in solved])


def _with_determinant(estimates: DataFrame) -> DataFrame:
    return estimates.withColumn("log_det", 2 * reduce(
        lambda a, b: a + b, [F.log(_factor(i, i)) for i in range(len(RATES))]))


def _quartile_start(stats: DataFrame) -> DataFrame:
    """Medians, and independent spreads from the quartiles."""
    quartiles = stats.groupBy(GROUP).agg(*[
        F.percentile_approx(rate, [0.25, 0.5, 0.75]).alias(rate) for rate in RATES])
    columns = {f"centre_{i}": F.col(rate)[1] for i, rate in enumerate(RATES)}
    for j, rate in enumerate(RATES):
        spread = (F.col(rate)[2] - F.col(rate)[0]) / 1.35 + LEAST_SPREAD[j]
        columns |= {_factor(i, j): spread if i == j else F.lit(0.0)
                    for i in range(j, len(RATES))}
    return _with_determinant(quartiles.select(
        *GROUP, F.lit(0).alias("start"), *[c.alias(name) for name, c in columns.items()]))


def _fitted(rows: DataFrame, *others: Column) -> DataFrame:
    """Centre and covariance of the ``rows`` of every group and start."""
    core = rows.groupBy(*GROUP, "start").agg(
        *[F.avg(rate).alias(f"centre_{i}") for i, rate in enumerate(RATES)],
        *[F.covar_pop(RATES[i], RATES[j]).alias(f"cov_{i}{j}") for i, j in PAIRS], *others)
    wider = core.withColumns({
        f"cov_{i}{j}": F.col(f"cov_{i}{j}") * CORE_TO_ALL + (LEAST_SPREAD[i] ** 2 if i == j else 0)
        for i, j in PAIRS})
    return _with_determinant(_with_cholesky(wider)).drop(*[f"cov_{i}{j}" for i, j in PAIRS])


def robust_estimates(stats: DataFrame, folder: str) -> DataFrame:
    """Centre and Cholesky factor of the minimum-covariance-determinant estimate of every group.

    ``stats`` has the group, the rates and ``text_hash``. A step takes the closest documents under
    each estimate and fits the next one to them, which never raises the determinant. Estimates and
    limits are small stored tables, so the documents are joined with them where they are.
    """
    drawn = F.pmod(F.xxhash64("text_hash"), F.lit(DRAWN_PART)).cast("int")
    of_all = _fitted(stats.withColumn("start", F.lit(1)))
    of_parts = _fitted(stats.withColumn("start", drawn + 2).where(drawn < DRAWN_STARTS))
    estimates = write_table(_quartile_start(stats).unionByName(of_all).unionByName(of_parts),
                            f"{folder}/estimates_0")
    for step in range(1, MOST_STEPS + 1):
        limits = (stats.join(estimates, GROUP).groupBy(*GROUP, "start")
                  .agg(F.percentile_approx(_squared_distance(), CORE_SHARE).alias("limit")))
        limited = write_table(estimates.drop("before").join(limits, [*GROUP, "start"]),
                              f"{folder}/limits_{step}")
        core = stats.join(limited, GROUP).where(_squared_distance() <= F.col("limit"))
        estimates = write_table(_fitted(core, F.min("log_det").alias("before")),
                                f"{folder}/estimates_{step}")
        # the starts differ in how they measure spread, so the first step says nothing yet
        if step > 1 and not estimates.where(F.col("before") - F.col("log_det") > SETTLED).limit(1).count():
            break
    fitted = [c for c in estimates.columns if c.startswith(("centre_", "factor_"))]
    best = estimates.groupBy(GROUP).agg(F.min(F.struct("log_det", "start", *fitted)).alias("best"))
    return write_table(best.select(*GROUP, *[f"best.{c}" for c in ("log_det", *fitted)]),
                       f"{folder}/estimates")


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row for every document: its base statistics, ``base_failed``, ``distance``, ``kept``.

    ``docs`` needs ``doc_id, text, lang, source``; other columns are ignored. ``base_failed`` marks
    fewer than 10 words, or more than 20 % of the words in repeated 5-word windows. ``distance`` is
    the robust distance from the document's language and source (a null one counts as empty); it
    is small where a group is a single document. A document is kept if it passes both. Repeated
    rows are judged alike, and an empty table gives an empty result.
    """
    out = run_folder(docs.sparkSession, "quality_rules")
    stats = write_table(with_rates(text_statistics(docs)), f"{out}/statistics")
    estimates = robust_estimates(stats, out)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    judged = stats.join(estimates, GROUP).withColumns({
        "base_failed": failed, "distance": F.sqrt(_squared_distance())})
    return judged.select(
        "doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).alias("kept"))


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    rejected = (judge_documents(docs).where("not kept")
                .select(F.col("doc_id").alias("rejected_id"), F.col("text_hash").alias("rejected_text"))
                .distinct())
    same = (docs["doc_id"].eqNullSafe(rejected["rejected_id"])
            & (F.xxhash64(docs["text"]) == rejected["rejected_text"]))
    return docs.join(rejected, same, "left_anti")
