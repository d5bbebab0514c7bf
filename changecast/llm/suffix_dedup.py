"""Remove every passage of 200 bytes that stands in more than one place, by sorting suffixes.

Sorting all suffixes of a corpus would move each byte 200 times.  Two equal passages also agree on where the smallest
hash of 64 neighbouring bytes lies in them, so suffixes are grouped by that lead and moved as one piece of text.
Pieces with a lead of their own cannot repeat.  Pieces that are equal as a whole repeat entirely.  Only the others,
around the ends of repeated passages, are sorted: sampled splitters deal them into ranges by lead, equal leads stay
together, and each range sorts its suffixes by eight bytes at a time, going on only where they still agree.  A lead with
too many pieces for that has its suffixes dealt into sorted ranges of their own, and neighbours are compared within the
ranges and across their boundaries, so no task holds all pieces of a common passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changecast.llm.decontamination import merge_spans
from changecast.llm.storage import discard, numbered, stored

PASSAGE = 200
LEAD = 64
WINDOW = PASSAGE - LEAD + 1
PLACE_BITS = 24
FACTOR = 0x9E3779B97F4A7C15
SLAB_BYTES = 2 << 20
LEAD_PIECES = SLAB_BYTES // (WINDOW + PASSAGE)  # pieces of one lead that fit into a slab
BYTE_HASH = np.random.default_rng(8).integers(0, 1 << 64, 256, dtype=np.uint64)
SPANS = "array<struct<start: int, stop: int>>"
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's factor and of its inverse for texts of up to ``2 ** bits`` bytes."""
    factors = [np.full((1 << bits) + 1, base, dtype=np.uint64) for base in (FACTOR, pow(FACTOR, -1, 1 << 64))]
    for powers in factors:
        powers[0] = 1
    return np.cumprod(factors[0]), np.cumprod(factors[1])


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return hashes ^ (hashes >> np.uint64(29))


def _sliding_least(values: np.ndarray, window: int) -> np.ndarray:
    """The least of every ``window`` neighbours, from running minima within blocks of that size."""
    count = len(values)
    blocks = np.full(-(-count // window) * window, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:count] = values
    blocks = blocks.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count - window + 1], ahead[window - 1:count])


def text_pieces(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts, lead hash and whole hash of the pieces of a text.

    Each start of a passage belongs to the piece of its lead, the leftmost one with the least hash.
    """
    if len(data) < PASSAGE:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    powers, inverse = _powers(max(17, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_HASH[np.frombuffer(data, np.uint8)] * powers[:len(data)], out=sums[1:])
    hashes = _mixed((sums[LEAD:] - sums[:-LEAD]) * inverse[:len(sums) - LEAD])
    mask = np.uint64((1 << PLACE_BITS) - 1)
    least = _sliding_least(hashes & ~mask | np.arange(len(hashes), dtype=np.uint64) & mask, WINDOW) & mask
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    count = np.diff(first, append=len(least))
    lead = first + ((least[first].astype(np.int64) - first) & int(mask))
    whole = (sums[first + count - 1 + PASSAGE] - sums[first]) * inverse[first]
    return first, count, hashes[lead], _mixed(whole ^ count.astype(np.uint64))


def repeated_starts(data: np.ndarray, starts: np.ndarray, keep_first: bool = False) -> np.ndarray:
    """Which starts have the same next ``PASSAGE`` bytes as another: a most-significant-first sort of suffixes.

    With ``keep_first``, as an earlier one; the sort is stable, so the first of equal ones leads them.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    keys = np.zeros(len(data) + 1, dtype=np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | padded[i:i + len(keys)]
    left, group = np.arange(len(starts)), np.zeros(len(starts), dtype=np.int64)
    for depth in range(0, PASSAGE, 8):
        key = keys[starts[left] + depth]
        order = np.lexsort((key, group))
        left, group, key = left[order], group[order], key[order]
        opens = np.concatenate([[True], (group[1:] != group[:-1]) | (key[1:] != key[:-1]), [True]])
        shared = ~(opens[:-1] & opens[1:])  # a suffix that differs from both neighbours is unique
        group = np.cumsum(opens[:-1])[shared]
        left = left[shared]
        if not len(left):
            break
    found = np.zeros(len(starts), dtype=bool)
    found[left[np.diff(group, prepend=-1) == 0] if keep_first else left] = True
    return found


def _find_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, 1024):
            part = batch.slice(offset, 1024)
            pieces = [text_pieces((text.as_py() or "").encode()) for text in part.column(1)]
            rows = np.repeat(part.column(0).to_numpy(), [len(p[0]) for p in pieces])
            first, count, lead, whole = (np.concatenate(parts) for parts in zip(*pieces, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)),
                                              pa.array(lead.view(np.int64)), pa.array(whole.view(np.int64))],
                                             names=["row", "start", "starts", "lead", "whole"])


def _cut_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row, text, pieces in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            data = text.encode()
            rows += [(row, p["start"], p["lead"], data[p["start"]:p["start"] + p["starts"] - 1 + PASSAGE], p["crowded"]) for p in pieces]
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(
            zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.bool_()), strict=True)],
            names=["row", "start", "lead", "piece", "crowded"])


def _sort_range(batches: Iterable[pa.RecordBatch], keep_first: bool = False) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of one range, a slab of whole leads at a time."""
    def resolve(slab: list[tuple]) -> pa.RecordBatch:
        rows, begins, _, pieces = zip(*sorted(slab, key=lambda piece: piece[:2]), strict=True)
        sizes = np.array([len(piece) for piece in pieces])
        counts, offsets = sizes - PASSAGE + 1, np.cumsum(sizes) - sizes
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        found = repeated_starts(np.frombuffer(b"".join(pieces), np.uint8), inside + np.repeat(offsets, counts), keep_first)
        owner, at = np.repeat(np.arange(len(slab)), counts)[found], inside[found]
        opens = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
        ends = np.append(opens[1:], len(at)) - 1 if len(opens) else opens
        start = np.array(begins)[owner[opens]]
        return pa.RecordBatch.from_arrays([
            pa.array(np.array(rows, dtype=np.int64)[owner[opens]]), pa.array((start + at[opens]).astype(np.int32)),
            pa.array((start + at[ends] + PASSAGE).astype(np.int32))], names=["row", "start", "stop"])

    slab: list[tuple] = []
    size = 0
    for batch in batches:
        for piece in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if size >= SLAB_BYTES and piece[2] != slab[-1][2]:
                yield resolve(slab)
                slab, size = [], 0
            slab.append(piece)
            size += len(piece[3])
    if slab:
        yield resolve(slab)


def _cut_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every suffix of the pieces, as far as one passage reaches."""
    for batch in batches:
        for offset in range(0, batch.num_rows, 256):
            part = batch.slice(offset, 256)
            cuts = [np.lib.stride_tricks.sliding_window_view(np.frombuffer(piece.as_py(), np.uint8), PASSAGE) for piece in part.column(2)]
            counts = [len(cut) for cut in cuts]
            starts = np.repeat(part.column(1).to_numpy(), counts) + np.concatenate([np.arange(n) for n in counts])
            ends = np.arange(len(starts) + 1, dtype=np.int32) * np.int32(PASSAGE)
            suffixes = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(cuts).tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(part.column(0).to_numpy(), counts)), pa.array(starts.astype(np.int32)), suffixes],
                                             names=["row", "start", "suffix"])


def _match_neighbours(batches: Iterable[pa.RecordBatch], keep_first: bool = False) -> Iterator[pa.RecordBatch]:
    """Places of one sorted range whose suffix equals a neighbour's; only the range's first and last keep their suffix.

    With ``keep_first``, only those equal to the neighbour before them.
    """
    last, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if last is None:
            yield batch.slice(0, 1)
        table = pa.Table.from_batches([batch] if last is None else [last, batch])
        suffixes = table.column("suffix")
        same = pc.equal(suffixes.slice(1), suffixes.slice(0, len(suffixes) - 1)).to_numpy().astype(bool)
        found = table.filter(pa.array(np.append(same & (not keep_first), False) | np.insert(same, 0, False)))
        yield from found.set_column(2, "suffix", pa.nulls(len(found), pa.binary())).to_batches()
        last, seen = batch.slice(batch.num_rows - 1), seen + batch.num_rows
    if seen > 1:
        yield last


def _crowded_spans(pieces: DataFrame, keep_first: bool) -> DataFrame:
    """Repeated passages among pieces of leads too large for one task; equal suffixes may lie in several ranges."""
    suffixes = pieces.select("row", "start", "piece").mapInArrow(_cut_suffixes, "row long, start int, suffix binary")
    order = ["suffix", "row", "start"]
    ranges = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ranges.mapInArrow(partial(_match_neighbours, keep_first=keep_first), "row long, start int, suffix binary"), "sorted-suffixes")
    edges = found.where("suffix is not null").groupBy("suffix").agg(F.collect_list(F.struct("row", "start")).alias("places"))
    places = F.slice(F.array_sort("places"), 2 if keep_first else 1, F.size("places"))
    across = edges.where("size(places) > 1").select(F.explode(places).alias("place")).select("place.*")
    return found.where("suffix is null").select("row", "start").union(across).select("row", "start", (F.col("start") + PASSAGE).alias("stop"))


def repeated_spans(texts: DataFrame, keep_first: bool = False) -> DataFrame:
    """Byte spans of repeated passages by ``row``; ``texts`` has ``row`` and ``text`` and is read twice.

    With ``keep_first``, the copy with the lowest row and start has no span of its own.
    """
    found = stored(texts.mapInArrow(_find_pieces, "row long, start int, starts int, lead long, whole long"), "pieces")
    leads = stored(found.groupBy("lead").agg(F.count("*").alias("n")).where("n > 1").select("lead"), "leads-met-twice")
    pieces = stored(found.join(leads, "lead", "left_semi"), "shared-leads")
    discard(found, leads)
    equal = stored(pieces.groupBy("lead", "whole").agg(F.count("*").alias("n"), F.min(F.struct("row", "start")).alias("place")), "equal-pieces")
    single = equal.groupBy("lead").agg(F.min("n").alias("least"), (F.count("*") > LEAD_PIECES).alias("crowded")).where("least = 1").drop("least")
    whole = pieces.join(equal.where("n > 1").select("lead", "whole", "place"), ["lead", "whole"])
    whole = whole.where(F.struct("row", "start") != F.col("place")) if keep_first else whole
    spans = whole.select("row", "start", (F.col("start") + F.col("starts") - 1 + PASSAGE).alias("stop"))
    # one piece stands for all equal ones where others with its lead are still open
    compared = equal.join(single, "lead").select("lead", "crowded", "place.*").join(
        pieces.select("row", "start", "starts"), ["row", "start"])
    wanted = compared.groupBy("row").agg(F.collect_list(F.struct("start", "starts", "lead", "crowded")).alias("pieces"))
    cut = stored(texts.join(wanted, "row").select("row", "text", "pieces").mapInArrow(
        _cut_pieces, "row long, start int, lead long, piece binary, crowded boolean"), "open-pieces")
    spans = spans.union(_crowded_spans(cut.where("crowded"), keep_first))
    ranges = cut.where("not crowded").drop("crowded").repartitionByRange("lead").sortWithinPartitions("lead")
    spans = stored(spans.union(ranges.mapInArrow(partial(_sort_range, keep_first=keep_first), "row long, start int, stop int")), "repeated-spans")
    discard(pieces, equal, cut)
    return spans


def _remove(batches: Iterable[pa.RecordBatch], as_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, merged = [], []
        for text, spans in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
            data, runs = (text.as_py() or "").encode(), merge_spans((s["start"], s["stop"]) for s in spans or ())
            ends = [0, *(stop for _, stop in runs)]
            kept.append(b"".join(data[a:b] for a, b in zip(ends, [*(start for start, _ in runs), len(data)], strict=True)))
            merged.append([{"start": a, "stop": b} for a, b in runs])
        remaining = pa.array([part.decode(errors="ignore") for part in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), remaining, pa.array(merged, SPAN_TYPE)], names=["doc", "kept", "spans"])


def remove_repeats(documents: DataFrame, as_text: bool = False, keep_first: bool = False) -> DataFrame:
    """For every row (as struct ``doc``) the bytes that remain in ``kept`` and the byte ``spans`` removed.

    Every copy of a repeated passage goes, the first one too unless ``keep_first``.  ``documents`` needs ``text``.  Null
    texts are empty.  Repeated rows are copies of each other like any equal texts.
    Spans may start or end inside a character; ``as_text`` gives the rest as a string without such parts of characters.
    """
    rows = numbered(documents)
    texts = rows.select("row", F.col("doc.text").cast("string").alias("text"))
    spans = repeated_spans(texts, keep_first).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    joined = rows.join(spans, "row", "left").select("doc", F.col("doc.text").cast("string").alias("text"), "spans")
    kind = rows.schema["doc"].dataType.simpleString()
    return joined.mapInArrow(partial(_remove, as_text=as_text), f"doc {kind}, kept {'string' if as_text else 'binary'}, spans {SPANS}")


def corpus_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document goes with the repeated passages, and a digest of what remains."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.select("doc.doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
