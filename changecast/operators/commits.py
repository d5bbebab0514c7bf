"""Commit log ingestion and resolution of per-file change rows into events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changecast.config import CODE_EXTENSIONS
from changecast.functions.columns import is_code_file, parse_iso_utc, resolve_path, with_value
from changecast.operators.components import connected_components
from changecast.session import work_dir
from changecast.sources.tables import stored_in_full

COMMIT_COLUMNS = ["commit_hash", "repo", "committed_at", "author", "is_merge"]
EVENT_COLUMNS = [
    "repo", "commit_hash", "mod_seq", "file", "committed_at", "author",
    "added_lines", "deleted_lines", "complexity", "is_code",
]


def parse_commits(raw: DataFrame) -> DataFrame:
    """One row per distinct commit hash with its parsed UTC time (NULL if unreadable).

    Rows equal in ``commit_hash`` are copies, so any one of them stands for
    the commit.  A NULL author becomes ``'unknown'``; other author text is kept
    as given.
    """
    return (
        raw.select(
            "commit_hash", "repo", "committed_at_text", "author_name", "parent_count",
        )
        .dropDuplicates(["commit_hash"])
        .select(
            "commit_hash",
            "repo",
            "committed_at_text",
            parse_iso_utc("committed_at_text").alias("committed_at"),
            F.coalesce(F.col("author_name"), F.lit("unknown")).alias("author"),
            (F.coalesce(F.col("parent_count"), F.lit(0)) >= 2).alias("is_merge"),
        )
    )


def ingest_commits(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the commit log into clean commits and a quarantine.

    Returns ``(commits, quarantine)``.  ``commits`` has one row per commit
    with a readable time; ``quarantine`` keeps the commits whose time text is
    empty or not a date, with that raw text and a reason.
    """
    parsed = parse_commits(raw)
    commits = parsed.where(F.col("committed_at").isNotNull()).select(*COMMIT_COLUMNS)
    quarantine = parsed.where(F.col("committed_at").isNull()).select(
        "commit_hash", "repo", "committed_at_text",
        F.lit("unreadable commit time").alias("reason"),
    )
    return commits, quarantine


def distinct_changes(raw_changes: DataFrame) -> DataFrame:
    """Drop exact repeats of change rows: one row per (commit_hash, mod_seq).

    The rows are first hash-partitioned on ``commit_hash`` so that the repeat
    removal and the later join to the commits share one exchange.
    """
    return raw_changes.repartition("commit_hash").dropDuplicates(["commit_hash", "mod_seq"])


def change_events(raw_changes: DataFrame, commits: DataFrame,
                  extensions: tuple[str, ...] = CODE_EXTENSIONS) -> tuple[DataFrame, DataFrame]:
    """Resolve change rows into events with path, time, author and filled counts.

    Returns ``(events, quarantine)``.  Change rows whose commit is not among
    ``commits`` go to the quarantine; rows whose resolved path is empty are
    dropped.  NULL line counts and complexity become 0.
    """
    changes = with_value(distinct_changes(raw_changes), "file", resolve_path("new_path", "old_path")).select(
        "commit_hash", "mod_seq", "file",
        F.coalesce("added_lines", F.lit(0)).cast("long").alias("added_lines"),
        F.coalesce("deleted_lines", F.lit(0)).cast("long").alias("deleted_lines"),
        F.coalesce("complexity", F.lit(0)).cast("long").alias("complexity"),
        F.col("repo").alias("change_repo"),
    )
    keyed = commits.select("commit_hash", "repo", "committed_at", "author")
    events = (
        changes.join(keyed, "commit_hash", "inner")
        .where(F.col("file").isNotNull() & (F.length("file") > 0))
        .withColumn("is_code", is_code_file("file", extensions))
        .select(*EVENT_COLUMNS)
    )
    quarantine = changes.join(keyed.select("commit_hash"), "commit_hash", "left_anti").select(
        "commit_hash", "mod_seq", F.col("change_repo").alias("repo"), "file",
        F.lit("unknown commit").alias("reason"),
    )
    return events, quarantine


def rename_lineages(raw_changes: DataFrame, events: DataFrame) -> DataFrame:
    """Per repository and path: the paths that renames tie together, named by the first of them, and all their changes.

    A rename links the event's file to its old path; chains, forks and cycles of links form one lineage.  Paths get
    numbers before they are tied, so that the rounds of joins move numbers only.  ``events`` is read more than once.
    """
    store = lambda frame, name: stored_in_full(frame, work_dir(events.sparkSession, name))
    key = ["commit_hash", "mod_seq"]
    old = distinct_changes(raw_changes).where(F.col("change_type") == "RENAME").select(*key, resolve_path(F.lit(""), "old_path").alias("old"))
    renames = store(events.select(*key, "repo", "file").join(old.where("old != ''"), key).select("repo", "file", "old").distinct(), "renames")
    counts = events.groupBy("repo", F.col("file").alias("path")).agg(F.count(F.lit(1)).alias("n"))
    known = counts.union(renames.select("repo", "old", F.lit(0).cast("long"))).groupBy("repo", "path").agg(F.sum("n").alias("n"))
    paths = store(known.withColumn("node", F.monotonically_increasing_id()), "paths")
    node = lambda name: paths.select("repo", F.col("path").alias(name), F.col("node").alias(f"{name}_node"))
    links = renames.join(node("file"), ["repo", "file"]).join(node("old"), ["repo", "old"]).select("file_node", "old_node")
    roots = connected_components(links).select(F.col("row").alias("node"), "root")
    tied = store(paths.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "tied_paths")
    lineages = store(tied.groupBy("root").agg(F.min("path").alias("lineage"), F.count(F.lit(1)).alias("n_paths"), F.sum("n").alias("n_changes")), "lineages")
    return tied.join(lineages, "root").select("repo", "path", "lineage", "n_paths", "n_changes")


def author_activity(raw_commits: DataFrame, events: DataFrame) -> DataFrame:
    """Per repository and calendar month of commit time: commits, merges, active and new authors, churn.

    An author is the trimmed, lower-cased e-mail address, which survives the
    spelling changes of names.  A new author makes their first commit of the
    repository in that month.  Line counts and distinct files come from the
    change ``events`` of the month's commits, all file kinds included.  Every
    aggregate is keyed by (repo, month) or finer, so a hot repository is
    spread over its months and pre-aggregated before each shuffle.
    """
    commits = (
        raw_commits.select("commit_hash", "repo", "committed_at_text", "author_email", "parent_count")
        .dropDuplicates(["commit_hash"])
        .select("repo", parse_iso_utc("committed_at_text").alias("committed_at"),
                F.lower(F.trim("author_email")).alias("author_id"),
                (F.coalesce(F.col("parent_count"), F.lit(0)) >= 2).alias("is_merge"))
        .where(F.col("committed_at").isNotNull())
        .withColumn("month", F.trunc(F.to_date("committed_at"), "month"))
    )
    monthly = commits.groupBy("repo", "month").agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.count_if("is_merge").alias("n_merges"),
        F.count_distinct("author_id").alias("n_authors"),
    )
    first = commits.where(F.col("author_id").isNotNull()).groupBy("repo", "author_id").agg(F.min("month").alias("month"))
    new = first.groupBy("repo", "month").agg(F.count(F.lit(1)).alias("n_new_authors"))
    lines = events.withColumn("month", F.trunc(F.to_date("committed_at"), "month")).groupBy("repo", "month").agg(
        F.sum("added_lines").alias("lines_added"),
        F.sum("deleted_lines").alias("lines_removed"),
        F.count_distinct("file").alias("n_files"),
    )
    return monthly.join(new, ["repo", "month"], "left").join(lines, ["repo", "month"], "left").select(
        "repo", "month", F.col("n_commits").cast("long"), F.col("n_merges").cast("long"),
        F.col("n_authors").cast("long"), F.coalesce("n_new_authors", F.lit(0)).cast("long").alias("n_new_authors"),
        F.coalesce("lines_added", F.lit(0)).cast("long").alias("lines_added"),
        F.coalesce("lines_removed", F.lit(0)).cast("long").alias("lines_removed"),
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
    )


def file_ownership(events: DataFrame) -> DataFrame:
    """Per repository and code file: changes, authors, the top author's share and the authors covering half.

    ``authors_for_half`` is the fewest authors, taken by most changes first,
    whose changes make up at least half of the file's.  Changes are first
    counted per (repo, file, author) with map-side combining, so the window
    that accumulates them holds one row per author of a file, however many
    changes a hot file has.
    """
    per_author = events.where(F.col("is_code")).groupBy("repo", "file", "author").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("repo", "file").orderBy(F.col("n").desc(), F.col("author").asc())
    whole = Window.partitionBy("repo", "file")
    ranked = (per_author.withColumn("_rank", F.row_number().over(order))
              .withColumn("_cum", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_total", F.sum("n").over(whole)))
    return ranked.groupBy("repo", "file").agg(
        F.first("_total").cast("long").alias("n_changes"),
        F.count(F.lit(1)).cast("long").alias("n_authors"),
        (F.max("n") / F.first("_total")).alias("top_author_share"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("_rank"))).cast("long").alias("authors_for_half"),
    )


def co_changed_files(events: DataFrame, block_files: int = 1000) -> DataFrame:
    """Pairs of code files that one commit changed together, with how often each is changed at all.

    A file counts once per commit.  The files of each commit are stored, so that
    the events are worked out once and not for every use.  The files' own counts
    are joined before the pairs are formed and travel with them, so the pairs, by
    far the largest table here, are shuffled once only, after partial counts.
    Commits of more than ``block_files`` files are dealt into blocks, and each
    pair of blocks is joined on its own, so no task forms all pairs of a very
    large commit.
    """
    store = lambda frame, name: stored_in_full(frame, work_dir(events.sparkSession, name))
    files = store(events.where(F.col("is_code")).select("repo", "commit_hash", "file").distinct(), "commit_files")
    counted = files.join(files.groupBy("repo", "file").agg(F.count(F.lit(1)).alias("n")), ["repo", "file"])
    blocks = files.groupBy("commit_hash").agg(F.ceil(F.count(F.lit(1)) / block_files).alias("blocks"))
    dealt = store(counted.join(blocks, "commit_hash").withColumn("block", F.pmod(F.xxhash64("file"), "blocks")), "counted_files")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    first = dealt.select("commit_hash", "repo", F.col("file").alias("file_a"), F.col("n").alias("n_a"), F.col("block").alias("block_a"), every.alias("block_b"))
    second = dealt.select("commit_hash", F.col("file").alias("file_b"), F.col("n").alias("n_b"), every.alias("block_a"), F.col("block").alias("block_b"))
    pairs = first.join(second, ["commit_hash", "block_a", "block_b"]).where(F.col("file_a") < F.col("file_b"))
    both = pairs.groupBy("repo", "file_a", "file_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("n_both"))
    return both.select(
        "repo", "file_a", "file_b", "n_both", "n_a", "n_b",
        (F.col("n_both") / F.col("n_a")).alias("a_to_b"), (F.col("n_both") / F.col("n_b")).alias("b_to_a"),
    )
