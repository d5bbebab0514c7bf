"""Re-Pair grammar compression of token ids, with random access to single documents.

Frequent pairs of neighbouring symbols are replaced by new symbols, round after round; a rule keeps what each
new symbol stands for and how many ids it expands to.  Pairs never cross a document's end, so any document, or
any range of one, can be expanded from its own symbols.

A shard file holds, in this order and little-endian: the magic ``RPAIR001``; six unsigned 64-bit numbers
(documents, rules, symbols, first rule symbol, bytes a symbol, unused); document ids (int64) and a byte each that
is 1 for a null id; the cumulative ids and the cumulative symbols at each document's end (uint64); the rules as
symbol pairs (uint32) and their expansion lengths (uint32); and the symbols.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

MAGIC = b"RPAIR001"
HASH_BITS = 18


def _common_pairs(symbols: np.ndarray, inside: np.ndarray, most: int, least: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the most frequent pairs start, and the number of each one's pair.

    Pairs are counted in buckets of a hash.  Each bucket counts one of its pairs; the salt changes with every round, so
    that a frequent pair which shared its bucket is found in the next.
    """
    left, right = symbols[:-1], symbols[1:]
    buckets = ((left * np.uint32(0x9E3779B1 + 2 * salt)) ^ (right * np.uint32(0x85EBCA77 + 2 * salt))) >> np.uint32(32 - HASH_BITS)
    counted = np.zeros((2, 1 << HASH_BITS), dtype=np.uint32)
    counted[0, buckets], counted[1, buckets] = left, right
    same = (counted[0][buckets] == left) & (counted[1][buckets] == right) & inside
    counts = np.bincount(buckets[same], minlength=1 << HASH_BITS)
    chosen = np.flatnonzero(counts >= least)
    chosen = chosen[np.argsort(-counts[chosen], kind="stable")[:most]]
    number = np.full(1 << HASH_BITS, -1, dtype=np.int32)
    number[chosen] = np.arange(len(chosen))
    numbers = number[buckets]
    at = np.flatnonzero(same & (numbers >= 0))
    return at, numbers[at]


def compress(ids: np.ndarray, ends: np.ndarray, rounds: int = 5, rules_a_round: int = 2048,
             least: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Symbols, symbol ends of the documents, rules and first rule symbol for ids whose documents end at ``ends``.

    Each round replaces up to ``rules_a_round`` pairs that occur at least ``least`` times, from left to right
    and without overlap; it stops after ``rounds`` or when no pair is that frequent.
    """
    symbols, first = ids.astype(np.uint32), int(ids.max(initial=0)) + 1
    last = np.zeros(len(ids), dtype=bool)
    full = np.diff(ends, prepend=0) > 0
    last[ends[full] - 1] = True
    rules = np.zeros((0, 2), dtype=np.uint32)
    for salt in range(rounds):
        at, rule = _common_pairs(symbols, ~last[:-1], rules_a_round, least, salt) if len(symbols) > 1 else (np.zeros(0, int),) * 2
        if not len(at):
            break
        new = np.zeros((rule.max() + 1, 2), dtype=np.uint32)
        new[rule, 0], new[rule, 1] = symbols[at], symbols[at + 1]
        # of pairs that overlap in a row, every second one is replaced
        opens = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        if len(opens) < len(at):
            taken = (np.arange(len(at)) - np.repeat(opens, np.diff(opens, append=len(at)))) % 2 == 0
            at, rule = at[taken], rule[taken]
        symbols[at] = first + len(rules) + rule
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, last, rules = symbols[keep], last[keep], np.concatenate([rules, new])
    symbol_ends = np.zeros(len(ends), dtype=np.int64)
    symbol_ends[full] = np.flatnonzero(last) + 1
    return symbols, np.maximum.accumulate(symbol_ends), rules, first


class Expansions:
    """What every symbol stands for, side by side in one array."""

    def __init__(self, rules: np.ndarray, lengths: np.ndarray, first: int):
        self.lengths = np.concatenate([np.ones(first, np.int32), lengths.astype(np.int32)])
        self.starts = (np.cumsum(self.lengths) - self.lengths).astype(np.int32)
        self.ids = np.empty(int(self.lengths.sum()), dtype=np.uint32)
        self.ids[:first] = np.arange(first)
        starts, sizes, at = self.starts.tolist(), self.lengths.tolist(), first
        for pair in rules.tolist():
            for part in pair:
                self.ids[at:at + sizes[part]] = self.ids[starts[part]:starts[part] + sizes[part]]
                at += sizes[part]

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        lengths = self.lengths[symbols]
        begin = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(self.starts[symbols] - begin, lengths) + np.arange(lengths.sum())]


def pack_shard(doc_ids: Sequence[int | None], documents: Sequence[bytes]) -> list[bytes]:
    """The parts of a shard file for documents given as little-endian 32-bit ids."""
    ids = np.frombuffer(b"".join(documents), dtype="<u4")
    ends = np.cumsum([len(data) // 4 for data in documents], dtype=np.int64)
    symbols, symbol_ends, rules, first = compress(ids, ends)
    lengths = np.ones(first + len(rules), dtype=np.uint32)
    for number, (left, right) in enumerate(rules.tolist(), first):
        lengths[number] = lengths[left] + lengths[right]
    width = 2 if first + len(rules) <= 1 << 16 else 4
    head = np.array([len(documents), len(rules), len(symbols), first, width, 0], dtype="<u8")
    numbers = np.array([doc_id or 0 for doc_id in doc_ids], dtype="<i8")
    missing = np.array([doc_id is None for doc_id in doc_ids], dtype=np.uint8)
    return [part.tobytes() if isinstance(part, np.ndarray) else part for part in (
        MAGIC, head, numbers, missing, ends.astype("<u8"), symbol_ends.astype("<u8"),
        rules.astype("<u4"), lengths[first:].astype("<u4"), symbols.astype(f"<u{width}"))]


@dataclass
class Shard:
    """A shard file opened for reading."""

    doc_ids: list[int | None]
    ends: np.ndarray
    symbol_ends: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    first: int

    @cached_property
    def expansions(self) -> Expansions:
        return Expansions(self.rules, self.lengths, self.first)

    @classmethod
    def open(cls, data: bytes) -> Shard:
        if data[:8] != MAGIC:
            raise ValueError("not a grammar-compressed shard")
        documents, rules, symbols, first, width, _ = np.frombuffer(data, "<u8", 6, 8).tolist()
        at, parts = 56, []
        for kind, count in (("<i8", documents), ("u1", documents), ("<u8", documents), ("<u8", documents),
                            ("<u4", 2 * rules), ("<u4", rules), (f"<u{width}", symbols)):
            parts.append(np.frombuffer(data, kind, count, at))
            at += parts[-1].nbytes
        numbers, missing, ends, symbol_ends, pairs, lengths, body = parts
        doc_ids = [None if gone else number for number, gone in zip(numbers.tolist(), missing.tolist(), strict=True)]
        return cls(doc_ids, ends.astype(np.int64), symbol_ends.astype(np.int64), pairs.reshape(-1, 2), lengths, body, first)

    def ids(self) -> np.ndarray:
        """All ids of the shard in order."""
        return self.expansions.expand(self.symbols)

    def document(self, number: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of one document; only the symbols that cover them are expanded."""
        begin = int(self.symbol_ends[number - 1]) if number else 0
        part = self.symbols[begin:int(self.symbol_ends[number])].astype(np.int64)
        sizes = np.ones(len(part), dtype=np.int64)
        sizes[part >= self.first] = self.lengths[part[part >= self.first] - self.first]
        reach = np.cumsum(sizes)
        stop = int(reach[-1]) if stop is None and len(reach) else stop or 0
        a, b = np.searchsorted(reach, start, "right"), np.searchsorted(reach, stop, "left") + 1
        skipped = int(reach[a - 1]) if a else 0
        return self.expansions.expand(part[a:b])[start - skipped:stop - skipped]
