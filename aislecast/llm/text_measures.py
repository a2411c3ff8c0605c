"""Lazily computed text metrics."""

from collections import Counter
from functools import cached_property
from operator import eq
from string import ascii_letters, ascii_uppercase, digits, punctuation

import numpy as np

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LETTER_LEAD_BYTES = ascii_letters.encode() + bytes(range(0xC0, 0x100))
_REPEAT_WINDOW = 5


class TextMetrics:
    """Metrics for a UTF-8 text. Words are split on ASCII whitespace and are case-sensitive."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        """The words, in order."""
        return self.text.split()

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self.text) - self._count(b" \t\n\v\f\r" + _CONTINUATION_BYTES)

    @property
    def n_symbols(self) -> int:
        """The number of symbols typical of markup, tables and spam."""
        return self._count(_SYMBOLS)

    @property
    def n_letters(self) -> int:
        """The number of ASCII letters and non-ASCII characters."""
        return self._count(_LETTER_LEAD_BYTES)

    @property
    def n_capitals(self) -> int:
        """The number of uppercase ASCII letters."""
        return self._count(ascii_uppercase.encode())

    @property
    def n_digits(self) -> int:
        """The number of ASCII digits."""
        return self._count(digits.encode())

    @property
    def n_punctuation(self) -> int:
        """The number of ASCII punctuation characters."""
        return self._count(punctuation.encode())

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines, with whitespace preserved."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @property
    def n_stutters(self) -> int:
        """The number of words identical to the preceding word."""
        return sum(map(eq, self.words, self.words[1:]))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a repeated 5-gram, including its first occurrence."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(_REPEAT_WINDOW))))
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        return int(np.minimum(np.diff(starts), _REPEAT_WINDOW).sum()) + _REPEAT_WINDOW

    @cached_property
    def _byte_counts(self) -> np.ndarray:
        return np.bincount(np.frombuffer(self.text, np.uint8), minlength=256)

    def _count(self, byte_values: bytes) -> int:
        return int(self._byte_counts[np.frombuffer(byte_values, np.uint8)].sum())
