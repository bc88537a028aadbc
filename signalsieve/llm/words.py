"""Vectorized word splitting and n-gram hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import xxhash

from signalsieve.llm import ragged

WHITESPACE = b" \t\n\v\f\r"
# The odd multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xBF58476D1CE4E5B9)


class Words(NamedTuple):
    """Dictionary-encoded words, where word ``i`` is ``vocabulary[codes[i]]``.

    ``bounds`` delimits the words of each text. ``starts`` and ``ends`` are the words' byte offsets
    in the concatenated texts.
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def digests(self) -> np.ndarray:
        """Return two independent 64-bit hashes per vocabulary word, as a two-row array."""
        digest_bytes = b"".join(map(xxhash.xxh3_128_digest, self.vocabulary))
        return np.frombuffer(digest_bytes, "<u8").reshape(-1, 2).T.copy()


def split_words(
    texts: ragged.Values, separators: bytes = WHITESPACE, lower: bool = False
) -> Words:
    """Split UTF-8 texts into words on ASCII ``separators``; ``lower`` lowercases A-Z only."""
    data, text_bounds = ragged.flatten(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(in_word) + 1, dtype=bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
    encoded = ragged.to_binary_array(
        word_bytes, ragged.lengths_to_bounds(ends - starts)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    bounds = np.searchsorted(starts, text_bounds)
    return Words(vocabulary, encoded.indices.to_numpy(), bounds, starts, ends)


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit values."""
    mixed = left * GOLDEN
    mixed ^= mixed >> np.uint64(32)
    mixed += np.asarray(right, np.uint64)
    mixed *= MIXER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_windows(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash every full sliding window of ``width`` elements.

    ``hashes[i]`` is the hash of the ``covered`` elements starting at ``i``. Each iteration doubles
    that span, up to ``width``.
    """
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes
