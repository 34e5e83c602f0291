"""What a Python worker process remembers from one task to the next."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

# What a dictionary entry takes besides the bytes of its word and ids.
ENTRY = 150


class WordMemory:
    """Token ids of words, encoded once and remembered in bounded memory.

    When a generation of words holds ``most`` bytes, the next one takes over only
    those that are met again, so rare words go and common ones stay."""

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]], most: int):
        self.encode = encode
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.size = 0

    def ids(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of each word, in order."""
        if self.size > self.most:
            self.older, self.known, self.size = self.known, {}, 0
        new = set(words).difference(self.known)
        if new:
            met = {w: self.older[w] for w in new if w in self.older}
            new = list(new.difference(met))
            met.update(zip(new, self.encode(new)))
            self.known.update(met)
            self.size += ENTRY * len(met) + sum(map(len, met)) + sum(map(len, met.values()))
        return map(self.known.__getitem__, words)


_encoder: dict = {}


def of_worker(kind: type, content: bytes):
    """The worker process's ``kind`` of encoder for a vocabulary, kept for later
    tasks. Another vocabulary replaces it, so one word memory exists at a time."""
    if _encoder.get("key") != (kind, content):
        _encoder.clear()
        _encoder.update(key=(kind, content), encoder=kind(content))
    return _encoder["encoder"]


def release() -> None:
    """Frees the encoder. Tasks that need their memory for other things call this
    first, since an earlier stage may have left one in their worker process."""
    _encoder.clear()
