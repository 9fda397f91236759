"""Per-document text metrics used by the quality rules and the quality classifier."""

import operator
import string
from functools import cached_property

import numpy as np
import xxhash

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LETTER_STARTS = string.ascii_letters.encode() + bytes(range(0xC3, 0x100))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(words: list[bytes], window_size: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``window_size`` words, in order."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = np.zeros(max(0, len(words) - window_size + 1), np.uint64)
    for offset in range(window_size):
        hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


class TextMetrics:
    """Metrics for a UTF-8 text. Each is computed lazily, so unused metrics cost nothing.

    Words are split on ASCII whitespace, and characters are counted as code points.
    """

    def __init__(self, text: bytes):
        self.text = text

    def count(self, byte_values: bytes) -> int:
        """Count the bytes in the text that match any of ``byte_values``."""
        return len(self.text) - len(self.text.translate(None, byte_values))

    @cached_property
    def words(self) -> list[bytes]:
        """The words in order."""
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line and not line.isspace()]

    @property
    def n_words(self) -> int:
        """Number of words."""
        return len(self.words)

    @property
    def n_lines(self) -> int:
        """Number of non-blank lines."""
        return len(self.lines)

    @cached_property
    def word_chars(self) -> int:
        """Number of non-whitespace characters."""
        return len(self.text) - self.count(
            string.whitespace.encode() + _CONTINUATION_BYTES
        )

    @cached_property
    def n_symbols(self) -> int:
        """Number of ``SYMBOLS`` characters, which are typical of markup and spam."""
        return self.count(SYMBOLS)

    @cached_property
    def n_letters(self) -> int:
        """Number of ASCII letters and characters at or above U+00C0."""
        return self.count(_LETTER_STARTS)

    @cached_property
    def n_capitals(self) -> int:
        """Number of uppercase ASCII letters."""
        return self.count(string.ascii_uppercase.encode())

    @cached_property
    def n_distinct_words(self) -> int:
        """Number of distinct words."""
        return len(set(self.words))

    @cached_property
    def n_echoes(self) -> int:
        """Number of words identical to the preceding word."""
        return sum(map(operator.eq, self.words, self.words[1:]))

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by repeated n-grams of ``REPEAT_WINDOW`` words, including first occurrences."""
        hashes = window_hashes(self.words, REPEAT_WINDOW)
        sorted_hashes = np.sort(hashes)
        duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if not len(duplicate_hashes):
            return 0
        starts = np.flatnonzero(np.isin(hashes, duplicate_hashes))
        return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())
