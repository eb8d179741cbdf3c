"""Distinct word shingles of texts, as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from puckworks.llm.words import mixed, words_of

_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``width`` words.

    A text with fewer words has its whole sequence as the only shingle; one
    without words, or a missing one, has none. Words are what stands between
    ASCII white space, with A-Z lower-cased.
    """
    for _, _, words in words_of(texts):
        hashes = words.hashes
        runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for j in range(width if len(runs) else 0):
            runs = runs * _FACTOR + hashes[j : j + len(runs)]
        runs = mixed(runs)
        for first, end in zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist()):
            if end - first >= width:
                yield np.unique(runs[first : end - width + 1])
            elif end > first:
                whole = np.array([end - first], np.uint64)
                for i in range(first, end):
                    whole = whole * _FACTOR + hashes[i]
                yield mixed(whole)
            else:
                yield np.empty(0, np.uint64)
