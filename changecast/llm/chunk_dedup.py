"""Remove repeated passages by content-defined chunks.

A gear hash rolls over each text's bytes and cuts where it hits a pattern, so that equal passages are cut alike
wherever they stand, and an insertion only changes the chunks around it.  A chunk whose digest was met before, in an
earlier row or further up in the same text, is a repeat.  Runs of neighbouring repeats are removed if they are long
enough to be a passage and not just a common phrase.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changecast.llm.storage import stored

CUT_BITS = 4  # a place in 2 ** CUT_BITS is a possible cut
LEAST_CHUNK = 16
MOST_CHUNK = 512
LEAST_PASSAGE = 80  # bytes
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)
CHUNKS = "doc_id long, n_bytes long, chunks array<struct<start: int, stop: int, digest: binary>>"
CHUNK_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("digest", pa.binary())]))


def gear_hash(data: bytes) -> np.ndarray:
    """At each byte the sum of ``GEAR[byte] << age`` over the last 32 bytes, modulo 2 ** 32."""
    hashes = GEAR[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8, 16):
        older = hashes[:-shift] << np.uint32(shift)
        hashes = hashes.copy()
        hashes[shift:] += older
    return hashes


def chunk_ends(data: bytes) -> np.ndarray:
    """Ends of a text's chunks.

    A possible cut counts if the one before it is at least ``LEAST_CHUNK`` away, which depends on nearby text only.
    Chunks beyond ``MOST_CHUNK`` are split at that distance.
    """
    cuts = np.flatnonzero(gear_hash(data) >> np.uint32(32 - CUT_BITS) == 0) + 1
    cuts = cuts[np.diff(cuts, prepend=-LEAST_CHUNK) >= LEAST_CHUNK]
    ends = np.append(cuts[cuts < len(data)], len(data))
    sizes = np.diff(ends, prepend=0)
    parts = (sizes + MOST_CHUNK - 1) // MOST_CHUNK
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.minimum(np.repeat(ends - sizes, parts) + (number + 1) * MOST_CHUNK, np.repeat(ends, parts))


def chunk_texts(documents: DataFrame) -> DataFrame:
    """Each row's chunks: byte range and 128-bit digest.  Null and empty texts have none."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                part = batch.slice(first, 1024)
                sizes, chunks = [], []
                for text in part.column(1):
                    data = (text.as_py() or "").encode()
                    ends = chunk_ends(data).tolist() if data else []
                    sizes.append(len(data))
                    chunks.append([(a, b, hashlib.blake2b(data[a:b], digest_size=16).digest()) for a, b in zip([0, *ends], ends)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(chunks, CHUNK_TYPE)],
                                                 names=["doc_id", "n_bytes", "chunks"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, CHUNKS)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """For every row the byte spans to remove, so that each passage stays where it is met first.

    Rows are ordered by ``doc_id``, equal and null ids by their place in the input.
    """
    texts = stored(chunk_texts(documents).withColumn("row", F.monotonically_increasing_id()), "text-chunks")
    place = F.struct("doc_id", "row", "chunk.start").alias("place")
    chunks = texts.select("row", "doc_id", F.explode("chunks").alias("chunk")).select("row", "chunk.*", place)
    repeated = chunks.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    spans = (chunks.join(repeated.select("digest", "first"), "digest").where("place != first")
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("parts")))
    # a run begins at a chunk that does not continue the one before, and ends at one that is not continued
    firsts = F.filter("parts", lambda part, i: (i == 0) | (F.get("parts", F.greatest(i - 1, F.lit(0)))["stop"] != part["start"]))
    lasts = F.filter("parts", lambda part, i: (i == F.size("parts") - 1) | (F.get("parts", i + 1)["start"] != part["stop"]))
    joined = F.zip_with(firsts, lasts, lambda first, last: F.struct(first["start"].alias("start"), last["stop"].alias("stop")))
    passages = spans.select("row", F.filter(joined, lambda run: run["stop"] - run["start"] >= LEAST_PASSAGE).alias("spans"))
    return texts.select("row", "doc_id", "n_bytes").join(passages, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("spans", F.expr("cast(array() as array<struct<start: int, stop: int>>)")).alias("spans"))


def chunk_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and where."""
    found = repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "spans")
