"""Encoding with a public byte-level BPE vocabulary, one distinct word at a time.

Byte-level BPE never merges over the place between a non-space character and a
space or line feed that follows it. A text is therefore cut there, each distinct part
is encoded once by the ``tokenizers`` library, and the parts' ids are joined.
The result equals the encoding of the whole text.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
from tokenizers import Tokenizer

#: Distinct words that a task remembers at most.
REMEMBERED = 900_000
PARTS_IN_TEXT = 50
_CUT = re.compile(r"(?<=\S)(?=[ \n])")


@functools.lru_cache(1)
def loaded(vocabulary: str) -> ByteBpe:
    """An encoder with the words that earlier tasks of this process met."""
    return ByteBpe(vocabulary)


class ByteBpe:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, vocabulary: str) -> None:
        """``vocabulary`` is the content of a tokenizer's JSON file."""
        before = json.loads(vocabulary).get("pre_tokenizer") or {}
        normalizer = json.loads(vocabulary).get("normalizer")
        self.by_word = before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and not normalizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        plain = [t for t in json.loads(vocabulary)["added_tokens"] if not (t["lstrip"] or t["rstrip"] or t["single_word"])]
        self.divider, self.divider_id = (plain[0]["content"], plain[0]["id"]) if plain else ("", -1)
        self.known: dict[str, bytes] = {}

    def _encode(self, parts: list[str]) -> list[bytes]:
        """The ids of each part. Parts go through the library in long texts, set apart by a special token."""
        found = []
        for k in range(0, len(parts), PARTS_IN_TEXT):
            some = parts[k : k + PARTS_IN_TEXT]
            text = self.divider.join(some) if self.divider else ""
            if len(some) == 1 or not self.divider or text.count(self.divider) >= len(some):
                rows = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
                found += [np.array(row.ids, "<u4").tobytes() for row in rows]
                continue
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(ids == self.divider_id) * 4
            ids, begins = ids.tobytes(), [0, *(ends + 4).tolist()]
            found += [ids[a:b] for a, b in zip(begins, [*ends.tolist(), len(ids)])]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [row for text in texts for row in self._encode([text])]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut, known = [_CUT.split(text) for text in texts], self.known
        new = list({word for words in cut for word in words}.difference(known))
        known.update(zip(new, self._encode(new)))
        return [b"".join(map(known.__getitem__, words)) for words in cut]
