"""Rule-based quality filter with verdicts on whole hosts, in DataFrame functions only.

Each text is measured by simple rules.  The failures are then counted by host, and each host's failure rate is
shrunk towards the rate of all hosts by a beta prior fitted to them, so that a few bad pages do not condemn a small
host.  Documents of a host whose shrunk rate is too high go with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changecast.llm.storage import stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
HOST_LIMIT = 0.6  # a host is rejected if more than this share of its documents fails, after shrinking
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, from the positions of equal neighbours in hash order."""
    hashes = F.transform(words, lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))
    windows = F.array_sort(F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0))))

    def covered(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, k: (w["h"] == F.get(ordered, k + 1)["h"]) | ((k > 0) & (w["h"] == F.get(ordered, F.greatest(k - 1, F.lit(0)))["h"])))
        start = F.struct(F.lit(0).alias("total"), F.lit(-3).alias("last"))
        step = lambda sum_, at: F.struct((sum_["total"] + F.least(F.lit(3), at - sum_["last"])).alias("total"), at.alias("last"))
        return F.aggregate(F.array_sort(F.transform(same, lambda w: w["i"])), start, step, lambda sum_: sum_["total"])

    return F.coalesce(_bound(windows, covered), F.lit(0))


def measure_text(documents: DataFrame) -> DataFrame:
    """Add ``MEASURES`` and ``base_failed`` to every row; a null text measures like an empty one."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(F.translate(text, SPACES[1:], " " * 5), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    counts = _bound(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    doubles = _bound(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))
    measured = documents.withColumn("_counts", counts).withColumns({
        "n_words": F.col("_counts.n").cast("long"),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": doubles.cast("long"),
        "n_repeat_words": F.col("_counts.repeated").cast("long"),
    }).drop("_counts")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def rejected_hosts(measured: DataFrame) -> DataFrame:
    """Hosts (column ``source``) to reject, with their shrunk failure rate.

    The prior's mean and weight match the mean and variance of the rates between hosts (method of moments).  Rates
    that hardly differ give a heavy prior, so that no host stands out by chance.
    """
    hosts = measured.where("source is not null").groupBy("source").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    prior = hosts.agg((F.sum("failed") / F.sum("n")).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("variance"),
                        F.avg(1 / F.col("n")).alias("noise"))
    mean = F.col("mean")
    spread = F.greatest(F.col("variance") - mean * (1 - mean) * F.col("noise"), F.lit(1e-6))
    fitted = prior.select("mean", F.greatest(mean * (1 - mean) / spread - 1, F.lit(1.0)).alias("weight")).first()
    if fitted.mean is None:  # no host at all
        return hosts.select("source", F.lit(0.0).alias("failure_rate")).limit(0)
    shrunk = (F.col("failed") + fitted.mean * fitted.weight) / (F.col("n") + fitted.weight)
    return hosts.select("source", shrunk.alias("failure_rate")).where(F.col("failure_rate") > HOST_LIMIT)


def judge_hosts(measured: DataFrame) -> DataFrame:
    """Add ``kept`` to measured rows: false if the text failed or its host is rejected.

    ``measured`` must be a stored table, as it is read twice.  Rows without a source are judged by their text alone.
    """
    hosts = stored(rejected_hosts(measured), "rejected-hosts").select(F.col("source").alias("_host"), F.lit(True).alias("_rejected"))
    judged = measured.join(hosts, F.col("source") == F.col("_host"), "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("_rejected").isNull()).drop("_host", "_rejected")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    measured = stored(measure_text(documents).drop("text"), "text-measures")
    return judge_hosts(measured).select("doc_id", *MEASURES, "base_failed", "kept")
