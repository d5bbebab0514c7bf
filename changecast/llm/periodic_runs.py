"""Find stretches of text that repeat with a period, such as stuck generators and pasted lines, and collapse them.

A suffix automaton of the words has one state for all strings that end at the same places; its links form a tree in
which the suffixes read so far lie on one path to the root.  Each state remembers where its strings ended last.  A new
word recolours its path, as the access step of a link-cut tree does: neighbouring states with the same last end go
as one segment.  If the distance from that last end to the new one is a length that the segment holds, the text between
is a square, the same words twice in a row.  A run is a square extended as far as its period holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_RUN = 12  # words
GRAM = LEAST_RUN // 2  # every run holds two equal strings of so many words, one period apart, around each of its words
MIX = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start: long, length: long, period: long>>"
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repetitive_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches outside of which no run can lie: all their words are in word groups that the stretch holds twice."""
    hashes = np.zeros(max(0, len(words) - GRAM + 1), dtype=np.uint64)
    for i in range(GRAM):
        hashes = (hashes ^ words[i:i + len(hashes)].astype(np.uint64)) * MIX
        hashes ^= hashes >> np.uint64(29)
    found, left = [], [(0, len(words))]
    while left:
        start, stop = left.pop()
        if stop - start < LEAST_RUN:
            continue
        part = hashes[start:stop - GRAM + 1]
        ordered = np.sort(part)
        repeated = np.isin(part, ordered[1:][ordered[1:] == ordered[:-1]])
        change = np.zeros(stop - start + 1, dtype=np.int64)
        change[:len(part)] += repeated
        change[GRAM:] -= repeated
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).reshape(-1, 2) + start
        if len(edges) == 1 and (edges[0] == (start, stop)).all():
            found.append((start, stop))
        else:
            left += map(tuple, edges.tolist())
    return sorted(found)


class SuffixAutomaton:
    """States with the length of their longest string, their suffix link, and the state of every prefix."""

    def __init__(self, words: Sequence[int]):
        steps: list[dict[int, int]] = [{}]
        self.lengths, self.links, self.prefixes = [0], [-1], []
        last = 0
        for word in words:
            new, state = self._add(steps, {}, self.lengths[last] + 1, 0), last
            while state >= 0 and word not in steps[state]:
                steps[state][word] = new
                state = self.links[state]
            if state >= 0:
                target = steps[state][word]
                if self.lengths[target] == self.lengths[state] + 1:
                    self.links[new] = target
                else:
                    copy = self._add(steps, steps[target].copy(), self.lengths[state] + 1, self.links[target])
                    while state >= 0 and steps[state].get(word) == target:
                        steps[state][word] = copy
                        state = self.links[state]
                    self.links[target] = self.links[new] = copy
            self.prefixes.append(new)
            last = new

    def _add(self, steps: list[dict[int, int]], onward: dict[int, int], length: int, link: int) -> int:
        steps.append(onward)
        self.lengths.append(length)
        self.links.append(link)
        return len(steps) - 1

    def path_heads(self) -> list[int]:
        """The top state of each state's heavy path, so that few paths lie between any state and the root."""
        links, order = self.links, np.argsort(self.lengths, kind="stable").tolist()
        weight, heavy = [1] * len(links), [0] * len(links)
        for state in reversed(order[1:]):
            above = links[state]
            weight[above] += weight[state]
            if not heavy[above] or weight[state] > weight[heavy[above]]:
                heavy[above] = state
        heads = list(range(len(links)))
        for state in order[1:]:
            if links[state] and heavy[links[state]] == state:
                heads[state] = heads[links[state]]
        return heads


def squares(automaton: SuffixAutomaton) -> Iterator[tuple[int, int]]:
    """Last word and period of every square whose half is not a repetition itself, by last word."""
    lengths, links, heads = automaton.lengths, automaton.links, automaton.path_heads()
    ends: list[list[tuple[int, int]]] = [[] for _ in lengths]  # by path head: segments as (longest string, last end), topmost last
    for place, state in enumerate(automaton.prefixes):
        while state:
            segments, longest = ends[heads[state]], lengths[state]
            above = links[heads[state]]
            shorter = lengths[above]
            while segments and shorter < longest:
                reach, end = segments[-1]
                if shorter < place - end <= min(reach, longest):
                    yield place, place - end
                if reach > longest:
                    break
                segments.pop()
                shorter = reach
            segments.append((longest, place))
            state = above


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs of at least ``LEAST_RUN`` words and two periods, by start and period."""
    runs = []
    for start, stop in repetitive_stretches(words):
        part = words[start:stop].tolist()
        reached: dict[int, int] = {}
        for end, period in squares(SuffixAutomaton(part)):
            if end < reached.get(period, 0):
                continue
            first, end = end - 2 * period + 1, end + 1
            while end < len(part) and part[end] == part[end - period]:
                end += 1
            reached[period] = end
            if end - first >= LEAST_RUN:
                runs.append((start + first, end - first, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes]) -> tuple[list[tuple[int, int, int]], bytes]:
    """A text's runs, and its words without those that only repeat a run's first period."""
    numbers = {word: i for i, word in enumerate(set(words))}
    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = list(compress(words, kept.tolist()))
    return runs, b" ".join(words)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """For every row ``doc_id``, its ``runs`` and the text ``collapsed`` to one period of each run.

    Words are separated by ASCII white space and joined by one space.  Runs count words from 0 and may overlap; a word
    goes if any run repeats it.  Null and empty texts have no runs and collapse to an empty text.  Repeated rows and
    null ids stay as they are, and other columns are not read.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, 256):
                part = batch.slice(offset, 256)
                found = [collapse((text.as_py() or "").encode().split()) for text in part.column(1)]
                runs = [[{"start": a, "length": n, "period": p} for a, n, p in runs] for runs, _ in found]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(runs, RUN_TYPE), pa.array([text.decode() for _, text in found], pa.string())],
                                                 names=["doc_id", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(work, f"doc_id long, runs {RUNS}, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (of equals the first, then the shortest period) and digests."""
    found = collapse_runs(documents)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"])))
    lines = F.array_join(F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])), "\n")
    return found.select("doc_id", "runs", "collapsed", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"), F.col("longest.length"),
        (-F.col("longest.col3")).alias("period"), F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
