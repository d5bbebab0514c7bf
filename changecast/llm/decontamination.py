"""Find benchmark text inside documents by a prefix-filtered join on word shingles.

A benchmark item is cut into windows of ten words (a shorter item is one window).  A document can only contain a
window if it contains all of its shingles, so one shingle a window is enough to look for: the one that is rarest in
the documents.  Where it is met, the window's place follows from the shingle's position; it must fit into the
document, and its words are then compared one by one.

The benchmark may have any size: its windows are dealt into blocks of bounded size, and the documents pass by each
block once.  Nothing about a document leaves its task, so common passages cause no skew.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changecast.llm.storage import stored

WINDOW = 10
SHINGLE = 3
BLOCK_WINDOWS = 200_000  # a window takes at most WINDOW * (LONG_WORD + 1) bytes
LONG_WORD = 64
FOLD = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SPANS = "array<struct<start: int, stop: int>>"
Window = tuple[bytes, ...]


def fold_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of digits, ASCII letters and all characters beyond ASCII; very long ones as digests."""
    words = (text or "").encode().translate(FOLD).split()
    if words and len(max(words, key=len)) > LONG_WORD:
        return [word if len(word) <= LONG_WORD else hashlib.sha256(word).hexdigest().encode() for word in words]
    return words


def item_windows(words: list[bytes]) -> set[Window]:
    return {tuple(words[i:i + WINDOW]) for i in range(max(1, len(words) - WINDOW + 1))} if words else set()


def shingles(words: list[bytes] | Window, size: int) -> Iterable[Window]:
    return zip(*(words[i:] for i in range(size)))


def _blocks(benchmark: DataFrame, least_words: int) -> list[DataFrame]:
    """Distinct windows with their items, in tables of about ``BLOCK_WINDOWS`` rows each."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = fold_words(text)
                windows = [b" ".join(window) for window in item_windows(words)] if len(words) >= least_words else []
                yield pa.RecordBatch.from_pydict({"item": pa.array([item] * len(windows), pa.string()), "words": pa.array(windows, pa.binary())})

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    windows = stored(items.dropna().mapInArrow(cut, "item string, words binary").distinct(), "benchmark-windows")
    count = windows.count() // BLOCK_WINDOWS + 1
    return [windows.where(F.pmod(F.xxhash64("item", "words"), F.lit(count)) == block) for block in range(count)]


def _shingle_counts(documents: DataFrame, wanted: set[Window]) -> Counter[Window]:
    """How often each wanted shingle occurs in all documents."""
    ordered = sorted(wanted)
    shared = documents.sparkSession.sparkContext.broadcast(ordered)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {shingle: number for number, shingle in enumerate(shared.value)}
        sizes, found = sorted({len(shingle) for shingle in numbers}), Counter()
        for batch in batches:
            for text in batch.column(0):
                words = fold_words(text.as_py())
                for size in sizes:
                    found.update(filter(numbers.__contains__, shingles(words, size)))
        yield pa.RecordBatch.from_pydict({"shingle": pa.array([numbers[s] for s in found], pa.int32()), "n": pa.array(list(found.values()), pa.int64())})

    rows = documents.select(F.col("text").cast("string")).mapInArrow(count, "shingle int, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return Counter({ordered[row.shingle]: row.n for row in rows.collect()})  # at most one row per shingle of the block


def _prefixes(documents: DataFrame, block: DataFrame) -> dict[Window, list[tuple[int, Window, list[str]]]]:
    """For each window of the block its rarest shingle: the shingle's position, the window and its items."""
    items: dict[Window, list[str]] = defaultdict(list)
    for row in block.collect():
        items[tuple(bytes(row.words).split())].append(row.item)
    size = {window: min(SHINGLE, len(window)) for window in items}
    counts = _shingle_counts(documents, {s for window in items for s in shingles(window, size[window])})
    prefixes: dict[Window, list[tuple[int, Window, list[str]]]] = defaultdict(list)
    for window, names in items.items():
        at, rarest = min(enumerate(shingles(window, size[window])), key=lambda shingle: (counts[shingle[1]], shingle))
        prefixes[rarest].append((at, window, names))
    return dict(prefixes)


def contained_windows(words: list[bytes], prefixes: dict[Window, list[tuple[int, Window, list[str]]]],
                      sizes: list[int]) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and items of every benchmark window inside a document's words."""
    for size in sizes:
        for position, shingle in enumerate(shingles(words, size)):
            for at, window, items in prefixes.get(shingle, ()):
                start, stop = position - at, position - at + len(window)
                if start >= 0 and stop <= len(words) and tuple(words[start:stop]) == window:
                    yield start, stop, items


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """For every row of ``documents`` (as struct ``doc``) its word count, the word spans found and their items.

    ``documents`` needs ``text``; ``benchmark`` needs ``item_id`` and ``text``, rows with a null in either are left
    out, and so are items of fewer than ``least_words`` words.  Null and empty texts have no words.  Each row is judged by itself, so repeated rows get equal results.
    """
    spark = documents.sparkSession
    found = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("doc"),
                             F.lit(0).alias("n_words"), F.expr(f"cast(array() as {SPANS})").alias("spans"),
                             F.expr("cast(array() as array<string>)").alias("items"))
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    for block in _blocks(benchmark, least_words):
        prefixes = spark.sparkContext.broadcast(_prefixes(documents, block))

        def search(batches: Iterable[pa.RecordBatch], prefixes=prefixes) -> Iterator[pa.RecordBatch]:
            table = prefixes.value
            sizes = sorted({len(shingle) for shingle in table})
            for batch in batches:
                doc, counts, all_spans, all_items = batch.column(0), [], [], []
                for text, spans, items in zip(doc.field("text"), batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                    words = fold_words(text.as_py())
                    hits = list(contained_windows(words, table, sizes))
                    counts.append(len(words))
                    all_spans.append([{"start": a, "stop": b} for a, b in merge_spans([(s["start"], s["stop"]) for s in spans] + [hit[:2] for hit in hits])])
                    all_items.append(sorted({*items, *(item for hit in hits for item in hit[2])}))
                yield pa.RecordBatch.from_arrays(
                    [doc, pa.array(counts, pa.int32()), pa.array(all_spans, span_type), pa.array(all_items, pa.list_(pa.string()))],
                    names=["doc", "n_words", "spans", "items"])

        found = found.mapInArrow(search, T.StructType(found.schema.fields))
    return found


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.select("doc.doc_id", F.col("n_words").cast("long").alias("n_words"), hits.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
