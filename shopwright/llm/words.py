"""Hashed words and shingles of texts."""

from __future__ import annotations

import numpy as np
import pandas as pd

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Words hashed at once; longer texts are hashed in stretches.
STRETCH_WORDS = 200_000


def hashed(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    parts = [pd.util.hash_array(np.array([*words[i : i + STRETCH_WORDS], None], object)[:-1], categorize=False) for i in range(0, len(words), STRETCH_WORDS)]
    return np.concatenate(parts) if parts else np.zeros(0, "u8")


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes."""
    n = max(len(words) - size + 1, 0)
    out = np.full(n, size, "u8")
    for i in range(size):
        out = (out ^ words[i : i + n]) * MIX
        out ^= out >> np.uint64(32)
    return out


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of ``size``-word shingles, in order; fewer words are one shingle, none have none."""
    return np.unique(sequence_hashes(words, min(size, len(words)))) if len(words) else np.zeros(0, "u8")


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The shingle set of each text. Words are separated by ASCII white space, with A-Z in lower case."""
    split = [text.encode("utf-8", "replace").lower().split() if text else [] for text in texts]
    flat, ends = hashed([word for words in split for word in words]), np.cumsum([len(words) for words in split])
    return [shingle_set(flat[end - len(words) : end], size) for end, words in zip(ends, split, strict=True)]
