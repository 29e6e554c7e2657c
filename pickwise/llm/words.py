"""Words of many texts at once as numpy arrays: positions and 64-bit hashes, no loop over rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: 0 white space, 1 ASCII letters, 2 ASCII digits and signs, 3 what may belong to either side.
KIND = np.full(256, 3, np.uint8)
KIND[:128] = 2
KIND[IS_SPACE] = 0
KIND[[*range(65, 91), *range(97, 123)]] = 1
KIND[[ord("'"), ord("|")]] = 3
#: Bytes hashed at a time, which bounds the memory for their powers.
BLOCK = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on every other."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@dataclass
class Words:
    """Words in text order. ends[i] is the number of words in the texts up to and with text i."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)

    @property
    def text(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.ends)), self.counts)

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """Equal words have equal hashes; A-Z count as a-z if fold_case."""
        out = np.empty(len(self.start), np.uint64)
        at = 0
        while at < len(out):
            first = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.stop, first + BLOCK, "right")))
            block = self.data[first : self.stop[to - 1]]
            power, inverse = _powers(len(block) + 1)
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(_BYTE[LOWER[block] if fold_case else block] * power[:-1], out=sums[1:])
            i, j = self.start[at:to] - first, self.stop[at:to] - first
            out[at:to] = mix((sums[j] - sums[i]) * inverse[i])
            at = to
        return out


def distinct(words: Words, hashes: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The different words as strings, and for each word its place among them."""
    _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    data = words.data.tobytes()
    return [data[i:j].decode() for i, j in zip(words.start[first].tolist(), words.stop[first].tolist())], place


_cache: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(n, BLOCK + 1)
    if size > BLOCK + 1 or not _cache:
        made = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, x)], dtype=np.uint64) for x in (_BASE, _INVERSE))
        if size > BLOCK + 1:
            return made[0][:n], made[1][:n]
        _cache[0] = made
    return _cache[0][0][:n], _cache[0][1][:n]


def portions(batches: Iterator[pa.RecordBatch], column: int | str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in slices with about size bytes of text each, or one row, to bound a task's memory."""
    for batch in batches:
        name = batch.schema.names[column] if isinstance(column, int) else column
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(name)))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; null texts are empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and len(texts) else np.empty(0, np.uint8)
    return raw, at - at[0]


def find_words(texts: pa.Array, cut_signs: bool = False) -> Words:
    """Words are runs of bytes other than the six ASCII white-space characters.

    With cut_signs they end between an ASCII letter and an ASCII digit or sign too. Apostrophes
    and bars stay with their neighbours, for the sake of contractions and markers like <|end|>.
    """
    data, offsets = text_bytes(texts)
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    finishes[last] = inside[last]
    if cut_signs:
        kind = KIND[data]
        cut = (kind[1:] * kind[:-1]) == 2
        begins[1:] |= cut
        finishes[:-1] |= cut
    start, stop = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(data, offsets, start, stop, np.searchsorted(start, offsets[1:]))


def windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of size words within one text, and the number of its first word."""
    if len(hashes) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    n = len(hashes) - size + 1
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k : k + n]
    first = np.arange(n)
    text_end = np.repeat(words.ends, words.counts)[:n]
    kept = first + size <= text_end
    return mix(out[kept]), first[kept]
