"""Harmonic packing of tokenized documents into training sequences of a fixed length.

Pieces are partitioned into reciprocal-capacity classes: class k holds the lengths of which k fit into a sequence
but k + 1 do not, and each of its sequences takes exactly k pieces.  Every task fills the sequences of all
classes by itself, so nothing is shuffled.  What would leave a sequence of its class clearly short is cut:
the front becomes a piece that divides the capacity, the rest is placed by the same rule.  Sequences still open
when a task ends are emptied into shared ones that are filled to the end, so a task pads one sequence only,
besides the few tokens a class leaves over.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changecast.llm.storage import tokenizer_definition
from changecast.llm.tokens import text_encoder

CAPACITY = 2048
SPARE = 64  # a piece stays whole if its class leaves at most 1/SPARE of a sequence empty
TASK_BITS = 33
PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
PACKED_ARROW = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
                         + [("ids", pa.binary())])


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document, in order: full sequences first, then class-sized pieces."""
    lengths, rest = [capacity] * (tokens // capacity), tokens % capacity
    while rest:
        count = capacity // rest
        whole = capacity - count * rest <= capacity // SPARE
        lengths.append(rest if whole else capacity // (count + 1))
        rest -= lengths[-1]
    return lengths


class SequenceFiller:
    """Fills the sequences of one task; yields pieces with their sequence and offset once a sequence is complete."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.next_sequence, self.capacity = first_sequence, capacity
        self.open: dict[int, list[Piece]] = defaultdict(list)

    def _close(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield *piece[:4], self.next_sequence, offset, piece.ids
            offset += piece.length
        self.next_sequence += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        start, tokens = 0, len(ids) // 4
        for length in cut_lengths(tokens, self.capacity):
            count = self.capacity // length
            self.open[count].append(Piece(doc_id, start, length, tokens, ids[4 * start:4 * (start + length)]))
            start += length
            if len(self.open[count]) == count:
                yield from self._close(self.open.pop(count))

    def finish(self) -> Iterator[tuple]:
        """Empty the open sequences into shared ones, cutting a piece where a sequence is full."""
        pieces, room = [], self.capacity
        for piece in (piece for _, group in sorted(self.open.items()) for piece in group):
            while piece.length > room:
                head = piece._replace(length=room, ids=piece.ids[:4 * room])
                piece = piece._replace(start=piece.start + room, length=piece.length - room, ids=piece.ids[4 * room:])
                yield from self._close([*pieces, head] if room else pieces)
                pieces, room = [], self.capacity
            pieces.append(piece)
            room -= piece.length
        if pieces:
            yield from self._close(pieces)
        self.open.clear()


def pack_documents(documents: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Encode whole texts, append ``end_id`` to each and pack the ids into sequences of ``CAPACITY``.

    One row per piece: its document, place there, ids (little-endian 32-bit), sequence and offset in it.
    A null text has the end id alone; repeated rows and null document ids are packed like any other.
    """
    tokenizer, end = documents.sparkSession.sparkContext.broadcast(definition), np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, filler = text_encoder(tokenizer.value), SequenceFiller(TaskContext.get().partitionId() << TASK_BITS)
        batch_of = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), PACKED_ARROW, strict=True)], schema=PACKED_ARROW)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                coded = encoder.encode(part.column(1).to_pylist())
                rows = [row for doc_id, ids in zip(part.column(0).to_pylist(), coded, strict=True) for row in filler.add(doc_id, ids + end)]
                if rows:
                    yield batch_of(rows)
        if rows := list(filler.finish()):
            yield batch_of(rows)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PACKED)


def packed_pieces(documents: DataFrame, tokenizer_folder: str) -> DataFrame:
    """Pieces of all documents with the checksum of their ids in place of the ids."""
    packed = pack_documents(documents, tokenizer_definition(tokenizer_folder), 1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packed_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
