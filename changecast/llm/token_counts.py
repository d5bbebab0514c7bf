"""Token counts that follow edits without encoding whole documents again.

Each document is cut into segments at places where the tokenizer always ends a token, and a tree over the segments
keeps the sums of their characters and tokens.  An edit finds its segments by walking down the tree; only they and
one neighbour on each side, which hold all context a token boundary can depend on, are cut and encoded anew.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changecast.llm.tokens import TextEncoder, text_encoder

LETTER = r"[^\W\d_]"
# a token ends before a space with a letter behind it, and between a letter and a mark, which serves scripts without spaces
SEGMENT = re.compile(rf".{{1,256}}?\Z|.{{256,}}?(?= {LETTER}|(?<={LETTER})[,.;:!?()，。、；：！？「」])|.+", re.DOTALL)


class CountTree:
    """Characters and tokens of a text's segments with their sums over subtrees."""

    def __init__(self, text: str, encoder: TextEncoder):
        self.encoder = encoder
        self.segments = SEGMENT.findall(text)
        self.encoded = len(text)
        self._sum([(len(part), len(ids) // 4) for part, ids in zip(self.segments, encoder.encode(self.segments), strict=True)])

    def _sum(self, leaves: list[tuple[int, int]]) -> None:
        self.size = 1 << max(0, len(leaves) - 1).bit_length()
        self.sums = [(0, 0)] * self.size + leaves + [(0, 0)] * (self.size - len(leaves))
        for node in range(self.size - 1, 0, -1):
            self._add(node)

    def _add(self, node: int) -> None:
        left, right = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = left[0] + right[0], left[1] + right[1]

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def find(self, place: int) -> tuple[int, int]:
        """The segment that holds a character, and the segment's first character."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if place >= start + self.sums[node][0] and self.sums[node + 1][0]:
                start += self.sums[node][0]
                node += 1
        return node - self.size, start

    def edit(self, start: int, stop: int, text: str) -> None:
        """Replace characters ``start`` to ``stop``; places beyond the text mean its end."""
        length = self.sums[1][0]
        start, stop = min(start, length), min(max(start, stop), length)
        first, _ = self.find(start)
        last, _ = self.find(stop)
        first, last = max(0, first - 1), min(len(self.segments), last + 2)
        begin = sum(len(part) for part in self.segments[first:self.find(start)[0]])
        begin = self.find(start)[1] - begin
        old = "".join(self.segments[first:last])
        new = SEGMENT.findall(old[:start - begin] + text + old[stop - begin:])
        leaves = [(len(part), len(ids) // 4) for part, ids in zip(new, self.encoder.encode(new), strict=True)]
        self.encoded += sum(map(len, new))
        self.segments[first:last] = new
        if len(new) == last - first:
            nodes = {self.size + first + i for i in range(len(new))}
            self.sums[self.size + first:self.size + last] = leaves
            while nodes := {node // 2 for node in nodes if node > 1}:
                for node in nodes:
                    self._add(node)
        else:
            kept = self.sums[self.size:self.size + len(self.segments) - len(new) + last - first]
            self._sum(kept[:first] + leaves + kept[last:])


def count_after_edits(documents: DataFrame, definition: str) -> DataFrame:
    """Tokens of every text before and after its edits, and how many characters the edits made it encode.

    ``documents`` has ``doc_id``, ``text`` and ``edits``: replacements of characters ``start`` to ``stop`` by ``text``,
    applied in order, each to the text that the one before left.  Nulls count as an empty text, no edits or an empty
    replacement; an edit without a place is skipped.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer.value)
        for batch in batches:
            rows: list[Sequence[int | None]] = []
            for doc_id, text, edits in zip(batch.column(0), batch.column(1), batch.column(2), strict=True):
                tree = CountTree(text.as_py() or "", encoder)
                before, encoded = tree.tokens, tree.encoded
                for edit in edits.as_py() or ():
                    if edit and edit["start"] is not None and edit["stop"] is not None:
                        tree.edit(max(0, edit["start"]), max(0, edit["stop"]), edit["text"] or "")
                rows.append((doc_id.as_py(), before, tree.tokens, tree.encoded - encoded))
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 4,
                                             names=["doc_id", "n_tokens_before", "n_tokens", "n_encoded_chars"])

    edits = F.col("edits").cast("array<struct<start: int, stop: int, text: string>>")
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), edits).mapInArrow(
        count, "doc_id long, n_tokens_before long, n_tokens long, n_encoded_chars long")
