"""Words of text blocks as 64-bit hashes, without regard to case and punctuation."""

from __future__ import annotations

import numpy as np

from gamelens.llm.hashing import span_hashes, word_spans

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def plain_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes of a block of texts, start and end of each word, and each text's first word.

    A word is a run of ASCII letters and digits and of all other characters,
    with A-Z and the Latin-1 capitals in lower case.
    """
    data = LOWER[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = data[accented]
    data[accented[(capital >= 0x80) & (capital <= 0x9E) & (capital != 0x97)]] += 0x20
    return data, *word_spans(data, offsets, NO_LETTER)


def plain_words(data: np.ndarray, offsets: np.ndarray, stems: tuple[int, ...] = ()) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the words of a block of texts, and the index of each text's first word.

    After the array of whole words comes one for the first bytes of each word
    for each length of ``stems``.
    """
    data, starts, ends, first = plain_spans(data, offsets)
    return [span_hashes(data, starts, e) for e in (ends, *(np.minimum(ends, starts + n) for n in stems))], first


class HashTable:
    """Looks up 64-bit hashes in a bounded set of known ones."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self._slot(hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(0xFFFFF)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the known ones among ``hashes``, and their indices in the known set."""
        at = np.flatnonzero(self.seen[self._slot(hashes)])
        if not len(at):
            return at, at
        row = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        known = self.hashes[row] == hashes[at]
        return at[known], self.order[row[known]]
