"""Token-id files: every document's ids in one global order, grammar-compressed in shards.

Documents are range-partitioned by id, so the files of successive partitions hold ascending document ids.
A manifest lists the finished files with their id counts; a running total over it gives each file's place in the
whole token stream.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changecast.llm.grammar import Shard, pack_shard
from changecast.llm.storage import new_folder, open_file, stored, tokenizer_definition, write_file
from changecast.llm.tokens import text_encoder

SHARD_BYTES = 16 << 20
MANIFEST = "task int, part int, path string, n_docs long, n_ids long"
READ_BACK = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(documents: DataFrame, definition: str, end_id: int, folder: str) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the ids in ascending order of ``doc_id``.

    Returns the manifest: a row per file with its task, its number within the task, address, documents and ids.
    A null text has the end id alone; null document ids come first; repeated ids are kept as they are.
    """
    spark = documents.sparkSession
    tokenizer, end = spark.sparkContext.broadcast(definition), np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, part = text_encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        coded: list[bytes] = []

        def flush() -> pa.RecordBatch:
            path = write_file(folder, ".rpair", pack_shard(doc_ids, coded))
            row = {"task": task, "part": part, "path": path, "n_docs": len(coded), "n_ids": sum(map(len, coded)) // 4}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema(
                [("task", pa.int32()), ("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

        size = 0
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1).to_pylist()), strict=True):
                    doc_ids.append(doc_id)
                    coded.append(ids + end)
                    size += len(ids) + 4
                    if size >= SHARD_BYTES:
                        yield flush()
                        doc_ids, coded, size, part = [], [], 0, part + 1
        if coded:
            yield flush()

    ordered = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, MANIFEST), "token-files")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Each document's place in the whole token stream, its id count and the checksum of its ids, read from the files."""
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    shard = Shard.open(file.read())
                data, ends = memoryview(shard.ids().astype("<u4")).cast("B"), shard.ends
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.doc_ids, pa.int64()), pa.array(starts + row["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.repartition(max(1, manifest.count())).mapInArrow(read, READ_BACK)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of all documents to token files and report every document as read back from them."""
    definition = tokenizer_definition(os.environ["TOKENIZER_DIR"])
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_token_files(write_token_files(documents, definition, 2, new_folder(spark, "token-ids")))
