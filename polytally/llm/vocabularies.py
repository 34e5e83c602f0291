"""Token ids of a public tokenizer, remembered word by word.

A tokenizer that drops white space and letter case encodes a text as its
lower-cased words one after another, so a worker encodes each distinct word once
and joins the remembered ids. Added tokens such as an end mark are found in the
text as written, so text that holds one is encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

from polytally.llm.memory import WordMemory
from polytally.llm.words import slices

# Bytes of remembered words and ids; encoding a word takes far longer than finding it here.
MEMORY = 40_000_000


def vocabulary(path: str | None, name: str) -> bytes:
    """The file's content, read where the job is planned: executors need no copy
    of the folder. ``path`` defaults to the folder in TOKENIZER_DIR."""
    with open(os.path.join(path or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class WordIds:
    """Token ids of texts as little-endian numbers of type ``kind``, for a
    tokenizer that drops white space and letter case."""

    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_str(content.decode())
        added = [re.escape(t.content.lower().encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Without added tokens the pattern matches nothing.
        self.added = re.compile(b"|".join(added) or b"(?!)")
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.memory = WordMemory(self._encode, MEMORY)

    def pack(self, token_id: int) -> bytes:
        return token_id.to_bytes(self.kind.itemsize, "little")

    def _encode(self, words: list[bytes]) -> Iterator[bytes]:
        """Encodes words as one text per thousand and tells them apart by where tokens start."""
        for i in range(0, len(words), 1000):
            texts = [w.decode("utf-8", "replace") for w in words[i : i + 1000]]
            encoded = self.tokenizer.encode_batch([" ".join(texts)], add_special_tokens=False)[0]
            ids = np.array(encoded.ids, self.kind)
            starts = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(ids))
            ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
            data, at, size = ids.tobytes(), 0, self.kind.itemsize
            for cut in np.searchsorted(starts, ends).tolist():
                yield data[size * at : size * cut]
                at = cut

    def encode(self, text: bytes) -> bytes:
        parts = []
        for part in slices(text):
            lowered = part.lower()
            if self.added.search(lowered):
                ids = self.tokenizer.encode(part.decode("utf-8", "replace"), add_special_tokens=False).ids
                parts.append(np.array(ids, self.kind).tobytes())
                continue
            parts.append(b"".join(self.memory.ids(lowered.split())))
        return b"".join(parts)
