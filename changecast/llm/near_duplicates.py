"""Near-duplicate documents: a Jaccard join on five-word shingles by a MinHash LSH forest.

Texts with equal shingle sets are one text with several copies.  Every distinct text has a label of ``LONGEST``
MinHash bytes in each of ``TREES`` trees.  The sorted labels of a tree are its prefix trie: texts that share a prefix lie
side by side, and what neighbours share is the depth at which they part.  Texts that share a whole label in some tree
become candidates first.  Candidates that hang together form a group, and inside groups all pairs are compared by their
exact shingle sets.  The similarities found tell how many links such long prefixes miss; while these are too many, the
matched prefixes are shortened and the groups that grew are compared again.  Large groups are dealt into blocks, and each
pair of blocks is a piece of work of its own that reports one row per text, never the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changecast.llm.decontamination import fold_words
from changecast.llm.storage import numbered, stored
from changecast.operators.components import connected_components

SHINGLE = 5
SIMILARITY = 0.8
TREES = 40
LONGEST = 11
RECALL = 0.9999
BLOCK_TEXTS = 64
MIX = np.uint64(0x9E3779B97F4A7C15)


def missed_share(similarity: float | np.ndarray, depth: int) -> float | np.ndarray:
    """Chance that two texts of this similarity share a prefix of ``depth`` hashes in no tree."""
    return (1 - similarity ** depth) ** TREES


SHORTEST = max(depth for depth in range(1, LONGEST + 1) if missed_share(SIMILARITY, depth) <= 1 - RECALL)
DEPTHS = range(SHORTEST, LONGEST + 1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; fewer than five words are one shingle."""
    words = fold_words(text)
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count, size = max(1, len(words) - SHINGLE + 1), min(SHINGLE, len(words))
    shingles = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        shingles = (shingles ^ hashes[i:i + count]) * MIX
        shingles ^= shingles >> np.uint64(29)
    return np.unique(shingles)


class Forest:
    """The MinHash functions of all trees."""

    def __init__(self) -> None:
        draw = np.random.default_rng(5)
        self.factors = draw.integers(0, 1 << 31, TREES * LONGEST, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.offsets = draw.integers(0, 1 << 32, TREES * LONGEST, dtype=np.uint32)

    def labels(self, shingles: np.ndarray) -> np.ndarray:
        """One row of 12 bytes per tree: the tree's number and one byte of each of its hashes."""
        low = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 0xFFFFFFFF, dtype=np.uint32)
        for first in range(0, len(low), 256):
            least = np.minimum(least, (low[first:first + 256, None] * self.factors + self.offsets).min(axis=0))
        hashes = (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
        return np.column_stack([np.arange(TREES, dtype=np.uint8), hashes.reshape(TREES, LONGEST)])


def _signatures(texts: DataFrame) -> DataFrame:
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest()
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch.column(2)]
            labels = [forest.labels(s) if len(s) else np.zeros((0, LONGEST + 1), np.uint8) for s in sets]
            offsets = pa.array(np.cumsum([0, *map(len, labels)]), pa.int32())
            labels = np.concatenate([*labels, np.zeros((0, LONGEST + 1), np.uint8)])
            head, tail = (np.ascontiguousarray(part).view(kind).ravel() for part, kind in ((labels[:, :8], ">i8"), (labels[:, 8:], ">i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
                     [pa.array(head.astype(np.int64)), pa.array(tail.astype(np.int32))], ["head", "tail"]))],
                names=["row", "doc_id", "digest", "labels"])

    return texts.mapInArrow(sign, "row long, doc_id long, digest binary, labels array<struct<head: long, tail: int>>")


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours among sorted labels and the length of the prefix they share; the first and last label stand alone."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        head, tail, rows = (column.to_numpy() for column in batch.columns)
        ends = [] if last else [0]
        if last:
            head, tail, rows = (np.append(old, new) for old, new in zip(last, (head, tail, rows)))
        last = head[-1:], tail[-1:], rows[-1:]
        labels = np.column_stack([head.astype(">i8").view(np.uint8).reshape(-1, 8), tail.astype(">i4").view(np.uint8).reshape(-1, 4)])
        depth = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
        near = np.flatnonzero(depth >= SHORTEST)
        yield _trie_rows(rows[near + 1], rows[near], depth[near])
        yield _trie_rows(rows[ends], head=head[ends], tail=tail[ends])
    if last:
        yield _trie_rows(last[2], head=last[0], tail=last[1])


def _trie_rows(row: np.ndarray, other: np.ndarray | None = None, depth: np.ndarray | None = None,
               head: np.ndarray | None = None, tail: np.ndarray | None = None) -> pa.RecordBatch:
    columns = {"row": (row, pa.int64()), "other": (other, pa.int64()), "depth": (depth, pa.int32()), "head": (head, pa.int64()), "tail": (tail, pa.int32())}
    return pa.RecordBatch.from_arrays([pa.nulls(len(row), kind) if values is None else pa.array(values).cast(kind) for values, kind in columns.values()],
                                      names=list(columns))


def trie_links(labels: DataFrame) -> DataFrame:
    """Links ``row``, ``other`` and ``depth`` between neighbours in the sorted tries.

    Texts that share a prefix of some depth in a tree hang together by links of at least that depth.  Sorting cuts the
    labels into ranges of equal size, however common a prefix is; the ends of the ranges are then compared in one small task.
    """
    schema = "row long, other long, depth int, head long, tail int"
    inside = stored(labels.select("head", "tail", "row").sort("head", "tail", "row").mapInArrow(_neighbours, schema), "trie-links")
    ends = inside.where("other is null").select("head", "tail", "row").coalesce(1).sortWithinPartitions("head", "tail", "row")
    return inside.union(ends.mapInArrow(_neighbours, schema)).where("other != row").select("row", "other", "depth")


def _compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Links inside one block or between two: per text the smallest row it hangs together with and its linked copies.

    ``texts`` counts the different texts it is linked to, and ``missed`` estimates for each of ``DEPTHS`` how many links
    like these a forest cut there misses.
    """
    depth, first, second = (part.as_py() for part in key[1:])
    rows, blocks, copies = (table.column(name).to_numpy() for name in ("row", "block", "copies"))
    sets = [shingle_set(text.as_py()) for text in table.column("text")]
    sizes = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders = np.repeat(np.arange(len(sets)), sizes)[order]
    starts = np.searchsorted(shingle[order], np.arange(shingle.max() + 2))
    shared = np.zeros((len(sets), len(sets)), dtype=np.int64)
    ends = np.cumsum(sizes)
    for i, end in enumerate(ends.tolist()):
        own = shingle[end - sizes[i]:end]
        lengths = starts[own + 1] - starts[own]
        at = np.arange(lengths.sum()) + np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths)
        shared[i] = np.bincount(holders[at], minlength=len(sets))
    united = sizes[:, None] + sizes - shared
    linked = shared >= SIMILARITY * united - 1e-9
    np.fill_diagonal(linked, False)
    if first != second:
        linked &= blocks[:, None] != blocks
    roots, before = rows.copy(), None
    while before is None or (roots != before).any():
        before = roots
        roots = np.minimum(roots, np.where(linked, roots, np.iinfo(np.int64).max).min(axis=1))
    links = linked @ copies
    found = links > 0
    near, far = np.nonzero(linked)
    alike = shared[near, far] / united[near, far]
    missed = [np.bincount(near, missed_share(alike, cut) / (1 - missed_share(alike, depth)), len(rows))[found] for cut in DEPTHS]
    return pa.table({"row": rows[found], "root": roots[found], "links": links[found].astype(np.int64), "texts": linked.sum(axis=1)[found],
                     "missed": pa.array(list(np.stack(missed, axis=1)), pa.list_(pa.float64()))})


def _depth_needed(verified: DataFrame) -> int:
    """The longest prefix that misses few enough links like those verified.

    One more link at the wanted similarity is assumed, so that few links prove little.
    """
    sums = verified.agg(F.sum("texts"), *(F.sum(F.col("missed")[i]) for i in range(len(DEPTHS)))).first()
    texts, *missed = (value or 0 for value in sums)
    few = [depth for depth, lost in zip(DEPTHS, missed) if lost + missed_share(SIMILARITY, depth) <= (1 - RECALL) * (texts + lost + 1)]
    return max(few, default=SHORTEST)


def _verified_links(texts: DataFrame, distinct: DataFrame, tries: DataFrame) -> DataFrame:
    """Per distinct text with links the result of ``_compare``, from prefixes as short as the target recall needs."""
    depth, before, verified = LONGEST, None, None
    while True:
        groups = stored(connected_components(tries.where(F.col("depth") >= depth).select("row", "other")), "candidate-groups")
        sizes = groups.groupBy("root").agg(F.count("*").alias("n"))
        grown = sizes if before is None else sizes.join(before, ["root", "n"], "left_anti")
        members = groups.join(stored(grown, "grown-groups"), "root").join(distinct.select("row", "copies"), "row")
        blocks = F.ceil(F.col("n") / BLOCK_TEXTS)
        members = stored(members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("row"), "blocks")), "candidates")
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
        work = texts.select("row", "text").join(members, "row").select("*", other).select(
            "root", F.lit(depth).alias("depth"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "row", "block", "copies", "text")
        links = work.groupBy("root", "depth", "i", "j").applyInArrow(_compare, "row long, root long, links long, texts long, missed array<double>")
        if verified is not None:
            links = links.union(verified.join(members, "row", "left_anti"))
        verified = stored(links, "verified-links")
        needed = _depth_needed(verified)
        if needed >= depth:
            return verified
        depth, before = needed, sizes


def near_duplicate_rows(rows: DataFrame) -> DataFrame:
    """For each of the ``numbered`` documents its class and the number of others at least ``SIMILARITY`` alike.

    A class is all rows that hang together by such links; its id is the smallest ``doc_id`` in it.  Texts without
    words are alone in their class.  The result also has ``row`` and ``keeper``, true for one row of each class.
    """
    texts = rows.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), F.col("doc.text").cast("string").alias("text"))
    signed = stored(_signatures(texts), "signatures")
    distinct = stored(signed.where("digest is not null").groupBy("digest").agg(
        F.min("row").alias("row"), F.count("*").alias("copies"), F.min("doc_id").alias("first_id")), "distinct-texts")
    labels = signed.join(distinct.select("row"), "row", "left_semi").select("row", F.inline("labels"))
    links = _verified_links(texts, distinct, stored(trie_links(labels), "tries"))

    classes = connected_components(links.select("row", "root"))
    named = distinct.join(classes, "row", "left").withColumn("root", F.coalesce("root", "row"))
    named = named.join(links.groupBy("row").agg(F.sum("links").alias("links")), "row", "left")
    names = named.groupBy("root").agg(F.min("first_id").alias("class_id"), F.min("row").alias("keeper_row"))
    named = named.join(names, "root").select("digest", "class_id", "keeper_row", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("row", "doc_id", "digest").join(stored(named, "classes"), "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "row",
        (F.col("row") == F.coalesce("keeper_row", "row")).alias("keeper"))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``near_duplicate_rows`` of documents without numbers; ``row`` is their place in a table of this call alone."""
    return near_duplicate_rows(numbered(documents.select("doc_id", "text")))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "class_id", "n_links")
