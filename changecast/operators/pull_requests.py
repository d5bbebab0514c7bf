"""Pull-request records: flatten, keep the latest version per id, derive features.

Every feature is a per-row column expression over the current table except
the repository mean (one grouped aggregate joined back by repo), the file mix
(one aggregate of ``pr_files`` by pull request) and the top-author list (a
bounded top-k brought to the driver as at most ``top`` names).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changecast.config import PullRequestConfig
from changecast.plans.joins import join_bounded

CURRENT_COLUMNS = [
    "id", "repo", "number", "state", "title", "body", "draft", "merged", "author_association", "author_login",
    "label_names", "created_at", "updated_at", "closed_at", "merged_at", "comments", "review_comments", "commits",
    "additions", "deletions", "changed_files",
]
# Characters that separate title words: the white space of Python's str.split.
WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# File extensions that count as configuration.
CONFIG_EXTENSIONS = ("json", "yml", "yaml", "toml", "ini", "cfg", "xml")


def flatten(records: DataFrame) -> DataFrame:
    """Nested fetched records → flat rows: repo from the base repository, author login, label names."""
    return records.select(
        "id", F.col("base.repo.full_name").alias("repo"), "number", "state", "title", "body", "draft", "merged",
        "author_association", F.col("user.login").alias("author_login"),
        F.transform(F.coalesce("labels", F.array()), lambda l: l["name"]).alias("label_names"),
        "created_at", "updated_at", "closed_at", "merged_at", "comments", "review_comments", "commits",
        "additions", "deletions", "changed_files",
    )


def latest_per_id(flat: DataFrame) -> DataFrame:
    """One row per id: the version with the greatest ``updated_at``.

    A grouped ``max_by`` is combined map-side, so an id fetched many times
    costs one partial row per task before the shuffle.
    """
    cols = [c for c in flat.columns if c != "id"]
    latest = flat.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("updated_at")).alias("_r"))
    return latest.select("id", *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*flat.columns)


def merge_current(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge flat ``updates`` into ``current`` by id: new ids are inserted, a later ``updated_at`` replaces.

    Reapplying the same updates gives the same table.
    """
    rows = updates.select(*CURRENT_COLUMNS)
    if current is not None:
        rows = current.select(*CURRENT_COLUMNS).unionByName(rows)
    return latest_per_id(rows)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def time_features(current: DataFrame, as_of: Column) -> DataFrame:
    created = F.col("created_at")
    weekday = F.weekday(created)
    hour = F.hour(created)
    return current.select(
        "id",
        F.year(created).alias("created_year"), F.month(created).alias("created_month"),
        weekday.alias("created_weekday"), hour.alias("created_hour"),
        (weekday >= 5).cast("int").alias("is_weekend"),
        ((hour >= 9) & (hour <= 17)).cast("int").alias("is_business_hours"),
        ((F.unix_micros("closed_at") - F.unix_micros(created)) / 3.6e9).alias("time_to_close_hours"),
        ((F.unix_micros(as_of) - F.unix_micros(created)) / 8.64e10).alias("pr_age_days"),
    )


def size_features(current: DataFrame) -> DataFrame:
    total = F.col("additions") + F.col("deletions")
    sized = current.select("id", "repo", "additions", "deletions", "changed_files", total.alias("total_lines_changed"))
    means = sized.groupBy("repo").agg(F.avg("total_lines_changed").alias("_repo_mean"))
    return join_bounded(sized, means, "repo", "left").select(
        "id", F.col("total_lines_changed").cast("long").alias("total_lines_changed"),
        _ratio(F.col("total_lines_changed"), F.col("changed_files")).alias("lines_per_file"),
        (F.col("additions") - F.col("deletions")).cast("long").alias("net_lines"),
        F.when(F.col("deletions") > 0, F.col("additions") / F.col("deletions"))
        .otherwise(F.col("additions").cast("double")).alias("add_delete_ratio"),
        F.when(F.col("_repo_mean") != 0, F.col("total_lines_changed") / F.col("_repo_mean"))
        .otherwise(F.lit(0.0)).alias("relative_pr_size"),
    )


def discussion_features(current: DataFrame, intense_at: int) -> DataFrame:
    total = (F.col("comments") + F.col("review_comments")).cast("long")
    return current.select(
        "id", total.alias("total_comments"),
        _ratio(total, F.col("additions") + F.col("deletions")).alias("comments_per_line"),
        _ratio(total, F.col("changed_files")).alias("comments_per_file"),
        _ratio(total, F.col("commits")).alias("comments_per_commit"),
        (total > F.lit(intense_at)).cast("int").alias("has_intense_discussion"),
    )


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Whether ``text`` contains any keyword, ignoring case (false for null text)."""
    low = F.lower(F.coalesce(text, F.lit("")))
    out = F.lit(False)
    for kw in keywords:
        out = out | low.contains(kw.lower())
    return out


def fenced_share(body: Column) -> Column:
    """Characters inside ``` fences (fences excluded; an unclosed fence runs to the end) over the body length."""
    parts = F.split(body, "```", -1)
    inside = F.aggregate(F.filter(parts, lambda _, i: i % 2 == 1), F.lit(0), lambda acc, p: acc + F.length(p))
    return F.when(F.length(body) > 0, inside / F.length(body)).otherwise(F.lit(0.0))


def text_features(current: DataFrame, cfg: PullRequestConfig) -> DataFrame:
    title = F.coalesce(F.col("title"), F.lit(""))
    spaced = F.translate(title, WHITESPACE, " " * len(WHITESPACE))
    words = F.size(F.filter(F.split(spaced, " ", -1), lambda w: w != ""))
    size = F.length(F.coalesce(F.col("body"), F.lit("")))
    category = (
        F.when(size == 0, "empty").when(size <= cfg.small_body_max, "small")
        .when(size <= cfg.medium_body_max, "medium").otherwise("large")
    )
    return current.select(
        "id", F.length(title).alias("title_length"), words.alias("title_word_count"),
        contains_any(F.col("title"), cfg.feature_keywords).cast("int").alias("title_has_feature"),
        contains_any(F.col("title"), cfg.fix_keywords).cast("int").alias("title_has_fix"),
        contains_any(F.col("title"), cfg.refactor_keywords).cast("int").alias("title_has_refactor"),
        fenced_share(F.coalesce(F.col("body"), F.lit(""))).alias("body_code_ratio"),
        category.alias("body_size_category"),
    )


def file_extension(filename: Column) -> Column:
    """Lower-cased text after the last '.' of the last path segment; null without a dot."""
    segment = F.substring_index(filename, "/", -1)
    return F.when(segment.contains("."), F.lower(F.substring_index(segment, ".", -1)))


def file_features(current: DataFrame, pr_files: DataFrame, cfg: PullRequestConfig) -> DataFrame:
    names = pr_files.select(F.col("pr_id").alias("id"), "filename").where(F.col("filename").isNotNull()).distinct()
    names = names.join(current.select("id"), "id", "left_semi").withColumn("_ext", file_extension(F.col("filename")))
    n = F.count("*")
    share = lambda cond: F.count_if(cond) / n
    agg = names.groupBy("id").agg(
        share(F.col("_ext") == "py").alias("py_files_ratio"),
        share(F.col("_ext") == "java").alias("java_files_ratio"),
        share(F.col("_ext") == "js").alias("js_files_ratio"),
        share(F.col("_ext") == "md").alias("md_files_ratio"),
        F.count_distinct("_ext").cast("int").alias("file_type_diversity"),
        share(F.lower("filename").contains("test")).alias("test_file_ratio"),
        share(F.col("_ext").isin(*CONFIG_EXTENSIONS)).alias("config_file_ratio"),
        F.max(contains_any(F.col("filename"), cfg.security_keywords).cast("int")).alias("has_security_files"),
        F.max(contains_any(F.col("filename"), cfg.financial_keywords).cast("int")).alias("has_financial_files"),
    )
    zero = {c: 0.0 for c in ("py_files_ratio", "java_files_ratio", "js_files_ratio", "md_files_ratio",
                             "test_file_ratio", "config_file_ratio")}
    out = current.select("id").join(agg, "id", "left").fillna(zero).fillna(
        {"file_type_diversity": 0, "has_security_files": 0, "has_financial_files": 0})
    return out.withColumn("is_focused_pr", (F.col("file_type_diversity") <= 1).cast("int"))


RISK_FEATURES = ("size_log", "changed_files_log", "commits_log", "comments_log", "review_comments_log", "listed_files_log")


def risk_training_rows(current: DataFrame, pr_files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Merged pull requests with ``RISK_FEATURES`` and ``y``: 1 if trouble was reported afterwards.

    The features come from the pull requests and their files alone.
    """
    listed = pr_files.select(F.col("pr_id").alias("id"), "filename").distinct().groupBy("id").agg(F.count("filename").alias("listed_files"))
    reported = outcomes.select(F.col("pr_id").alias("id"), F.lit(1).alias("y")).distinct()
    rows = current.where("merged").join(listed, "id", "left").join(reported, "id", "left")
    log = lambda value: F.log1p(F.greatest(F.coalesce(value, F.lit(0)), F.lit(0)).cast("double"))
    size = F.coalesce("additions", F.lit(0)) + F.coalesce("deletions", F.lit(0))
    counts = [log(F.col(name.removesuffix("_log"))).alias(name) for name in RISK_FEATURES[1:]]
    return rows.select(F.col("id").alias("row_id"), log(size).alias("size_log"), *counts, F.coalesce("y", F.lit(0)).alias("y"))


def rule_scores(current: DataFrame, files: DataFrame, discussion: DataFrame, cfg: PullRequestConfig) -> DataFrame:
    """Weighted rule score from reason flags, min-max normalised, with category and risky label.

    The label is defined by these rules, so the rule columns stay out of
    model features trained for it.
    """
    base = current.select("id", "title", "changed_files").join(
        files.select("id", "has_security_files", "has_financial_files"), "id").join(
        discussion.select("id", "total_comments"), "id")
    reasons = {
        "many_files": F.col("changed_files") > cfg.many_files_at,
        "touches_financial": F.col("has_financial_files") == 1,
        "touches_security": F.col("has_security_files") == 1,
        "many_comments": F.col("total_comments") > cfg.intense_at,
        "title_financial": contains_any(F.col("title"), cfg.financial_keywords),
        "title_security": contains_any(F.col("title"), cfg.security_keywords),
    }
    flagged = base.select("id", *[F.coalesce(c, F.lit(False)).cast("int").alias(f"has_risk_reason_{r}")
                                  for r, c in reasons.items()])
    weights = dict(cfg.rule_weights)
    raw = sum(F.col(f"has_risk_reason_{r}") * F.lit(float(weights.get(r, 0.0))) for r in reasons)
    count = sum(F.col(f"has_risk_reason_{r}") for r in reasons)
    scored = flagged.withColumn("risk_score_raw", raw.cast("double")).withColumn("risk_reason_count", count.cast("int"))
    lo, hi = scored.agg(F.min("risk_score_raw"), F.max("risk_score_raw")).first()
    norm = ((F.col("risk_score_raw") - F.lit(lo)) / F.lit(hi - lo)) if lo is not None and hi > lo else F.lit(0.0)
    out = scored.withColumn("risk_score_norm", norm)
    category = F.when(F.col("risk_score_norm") < 1 / 3, "low").when(F.col("risk_score_norm") < 2 / 3, "medium").otherwise("high")
    return out.withColumn("risk_category", category).withColumn(
        "is_risky", (F.col("risk_score_norm") >= cfg.risky_at).cast("int")).select(
        "id", "risk_score_raw", "risk_score_norm", "risk_category", "risk_reason_count", "is_risky",
        *[f"has_risk_reason_{r}" for r in reasons])


def top_values(df: DataFrame, column: str, top: int) -> list[str]:
    """The ``top`` most frequent non-null values, ties by value ascending (at most ``top`` rows reach the driver)."""
    rows = (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .orderBy(F.desc("count"), F.asc(column)).limit(top).collect())
    return [r[column] for r in rows]


def encode_authors(current: DataFrame, top: int) -> tuple[DataFrame, list[str]]:
    kept = top_values(current, "author_login", top)
    category = F.when(F.col("author_login").isin(*kept), F.col("author_login")).otherwise(F.lit("other")) if kept \
        else F.lit("other")
    return current.select("id", category.alias("author_category")), kept


def one_hot_long(current: DataFrame, repo_vocab: Sequence[str]) -> DataFrame:
    """(id, indicator, value): month_1..month_12 and repo_<slug> per vocabulary slug."""
    month = F.month("created_at")
    cells = [F.struct(F.lit(f"month_{m}").alias("indicator"), (month == m).cast("int").alias("value")) for m in range(1, 13)]
    cells += [F.struct(F.lit(f"repo_{s}").alias("indicator"), (F.col("repo") == s).cast("int").alias("value"))
              for s in repo_vocab]
    return current.select("id", F.explode(F.array(*cells)).alias("_c")).select(
        "id", "_c.indicator", F.coalesce(F.col("_c.value"), F.lit(0)).alias("value"))


def one_hot_wide(current: DataFrame, repo_vocab: Sequence[str], authors: Sequence[str]) -> DataFrame:
    """Indicator columns: month_*, repo_<slug> and author_top_<login> plus author_top_other."""
    month = F.month("created_at")
    cols = [(month == m).cast("int").alias(f"month_{m}") for m in range(1, 13)]
    cols += [F.coalesce((F.col("repo") == s).cast("int"), F.lit(0)).alias(f"repo_{s}") for s in repo_vocab]
    cols += [F.coalesce((F.col("author_login") == a).cast("int"), F.lit(0)).alias(f"author_top_{a}") for a in authors]
    kept = F.col("author_login").isin(*authors) if authors else F.lit(False)
    cols.append(F.when(kept, 0).otherwise(1).alias("author_top_other"))
    return current.select("id", *cols)


def risk_by_repo_month(current: DataFrame, scores: DataFrame) -> DataFrame:
    """Per repository and calendar month of creation: pull requests, risky ones and mean risk scores.

    ``scores`` is the output of ``rule_scores``; both inputs hold one row per
    id, so the join is one-to-one and the aggregate combines map-side.
    """
    joined = current.select("id", "repo", F.trunc(F.to_date("created_at"), "month").alias("month")).join(
        scores.select("id", "is_risky", "risk_score_norm", "risk_score_raw", "risk_reason_count"), "id")
    return joined.groupBy("repo", "month").agg(
        F.count(F.lit(1)).alias("n_pull_requests"),
        F.sum("is_risky").cast("long").alias("n_risky"),
        F.avg("is_risky").alias("risky_share"),
        F.avg("risk_score_norm").alias("mean_risk_score"),
        F.avg("risk_score_raw").alias("mean_raw_score"),
        F.avg("risk_reason_count").alias("mean_reason_count"),
    )


def merge_turnaround(current: DataFrame) -> DataFrame:
    """Per repository and month of creation: how many current pull requests merge or close, and how fast.

    Times to merge and to close are whole hours after creation; their
    quantiles are exact, and each group's buffer holds one entry per distinct
    hour.  Pull requests still open count only as open.
    """
    hours = lambda c: F.floor((F.unix_micros(c) - F.unix_micros("created_at")) / F.lit(3_600_000_000))
    rows = current.select(
        "repo", F.trunc(F.to_date("created_at"), "month").alias("month"), "draft",
        F.col("merged_at").isNotNull().alias("_merged"), F.col("closed_at").isNull().alias("_open"),
        hours("merged_at").alias("_to_merge"), hours("closed_at").alias("_to_close"),
    )
    return rows.groupBy("repo", "month").agg(
        F.count(F.lit(1)).alias("n_pull_requests"),
        F.count_if("_merged").alias("n_merged"),
        F.count_if(~F.col("_merged") & ~F.col("_open")).alias("n_closed_unmerged"),
        F.count_if("_open").alias("n_open"),
        F.count_if("draft").alias("n_draft"),
        (F.count_if("_merged") / F.count(F.lit(1))).alias("merge_rate"),
        F.percentile("_to_merge", 0.5).alias("median_hours_to_merge"),
        F.percentile("_to_merge", 0.9).alias("p90_hours_to_merge"),
        F.percentile("_to_close", 0.5).alias("median_hours_to_close"),
    )
