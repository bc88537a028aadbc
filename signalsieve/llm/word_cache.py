"""Cache the token ids of words in flat arrays, avoiding a Python object per word."""

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signalsieve.llm import ragged

INDEX_BITS = 32
INDEX_MASK = (1 << INDEX_BITS) - 1


class WordCache:
    """A cache of words and their token ids, with slots assigned in insertion order.

    ``index`` is sorted, and each entry packs a word's hash in the high bits and its slot in the low
    bits. Lookups find a candidate by hash, then compare bytes to guard against collisions.
    """

    def __init__(self):
        self.words = _BinaryColumnBuffer()
        self.ids = _BinaryColumnBuffer()
        self.index = np.empty(0, np.int64)

    def __len__(self) -> int:
        return len(self.index)

    def __iter__(self) -> Iterator[bytes]:
        return iter(self.words.take(np.arange(len(self))).to_pylist())

    @property
    def nbytes(self) -> int:
        return self.index.nbytes + self.words.nbytes + self.ids.nbytes

    def find(self, words: np.ndarray) -> np.ndarray:
        """Return each word's slot, or -1 on a cache miss."""
        slots = np.full(len(words), -1)
        if len(self):
            hashes = _hashes(words)
            order = np.argsort(hashes)
            positions = np.searchsorted(self.index, hashes[order])
            slots[order] = self.index.take(positions, mode="clip") & INDEX_MASK
            is_miss = pc.not_equal(self.words.take(slots), pa.array(words, pa.binary()))
            slots[np.asarray(is_miss)] = -1
        return slots

    def add(self, words: np.ndarray, ids: pa.Array) -> np.ndarray:
        """Cache words with their token ids as raw bytes, and return the assigned slots."""
        slots = len(self) + np.arange(len(words))
        entries = np.sort(_hashes(words) | slots)
        self.words.extend(pa.array(words, pa.binary()))
        self.ids.extend(ids)
        self.index = np.insert(
            self.index, np.searchsorted(self.index, entries), entries
        )
        return slots

    def shrink(self, max_bytes: int) -> None:
        """Evict down to ``max_bytes``, newest first because frequent words tend to appear early."""
        while self.nbytes > max_bytes:
            count = len(self) * 3 // 4
            self.index = self.index[(self.index & INDEX_MASK) < count]
            self.words.truncate(count)
            self.ids.truncate(count)


class _BinaryColumnBuffer:
    """A binary column that grows in place."""

    def __init__(self):
        self.data = bytearray()
        self.bounds = array("i", [0])

    @property
    def nbytes(self) -> int:
        return len(self.data) + self.bounds.itemsize * (len(self.bounds) - 1)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers).take(
            indices
        )

    def extend(self, values: pa.Array) -> None:
        data, bounds = ragged.flatten(values)
        self.bounds.fromlist((len(self.data) + bounds[1:]).tolist())
        self.data += data.data

    def truncate(self, count: int) -> None:
        del self.data[self.bounds[count] :]
        del self.bounds[count + 1 :]


def _hashes(words: np.ndarray) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words)) << INDEX_BITS
