"""Fast whole-text encoding with a byte-level BPE tokenizer file.

Almost every token boundary of running text falls before a single space, because the tokenizer glues a
space to the word behind it.  A text is therefore encoded word by word from a bounded cache of words met
before; only new words go through the tokenizer, many at once.  Texts where a space is not such a boundary
(runs of white space, special tokens) are encoded whole, so the ids always equal those of the full text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
CACHED_WORDS = 1_000_000
SPACE_MARK = "Ġ"  # how byte-level vocabularies write a leading space
UNSAFE_WORD = re.compile(r"[^\w!-/:-@\[-`{-~]|.*(?:<\||\s\s)", re.DOTALL)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith(SPACE_MARK)]] = True
        self.words: dict[str, bytes | None] = {}
        self.stops = {mark: self._whole(mark) for mark in ".,"}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=ID_TYPE).tobytes()

    def _forget(self) -> None:
        """Keep the cache bounded.  Common words were met first, so the latest ones go."""
        if len(self.words) > CACHED_WORDS:
            for word in list(islice(reversed(self.words), CACHED_WORDS // 4)):
                del self.words[word]

    def _learn(self, words: set[str]) -> None:
        """Cache the ids of each word with a leading space; None marks words that need their whole text."""
        plain, stopped = set(), []
        for word in words:
            if not word or UNSAFE_WORD.match(word):
                self.words[word] = None
            elif word[-1] in self.stops and word[:-1].isalpha():  # a full stop or comma is a token of its own here
                stopped.append(word)
                plain.add(word[:-1])
            else:
                plain.add(word)
        if safe := list(plain.difference(self.words)):
            self._encode_words(safe)
        for word in stopped:
            self.words[word] = self.words[word[:-1]] + self.stops[word[-1]]

    def _encode_words(self, safe: list[str]) -> None:
        ids = np.array(self.tokenizer.encode(" " + " ".join(safe), add_special_tokens=False).ids, dtype=ID_TYPE)
        starts = np.flatnonzero(self.opens_word[ids])
        if len(starts) == len(safe):
            data, ends = ids.tobytes(), [*(starts[1:] * 4).tolist(), len(ids) * 4]
            self.words.update(zip(safe, (data[a:b] for a, b in zip((starts * 4).tolist(), ends)), strict=True))
        else:
            self.words.update((word, self._whole(" " + word)) for word in safe)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of every text; a null text has none."""
        split = [(text or "").split(" ") for text in texts]
        out = []
        for first in range(0, len(split), 64):
            part = split[first:first + 64]
            met = set().union(*(words[1:] for words in part))
            self._forget()
            if new := met.difference(self.words):
                self._learn(new)
            for text, words in zip(texts[first:first + 64], part, strict=True):
                known = [self.words[word] for word in words[1:]]
                if not text:
                    out.append(b"")
                elif None in known or (words[0] and UNSAFE_WORD.match(words[0])):
                    out.append(self._whole(text))
                elif words[0]:
                    out.append(self._whole(words[0]) + b"".join(known))
                else:  # the text starts with a space, which belongs to its first word
                    out.append(b"".join(known))
        return out


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, kept between tasks."""
    return TextEncoder(definition)
