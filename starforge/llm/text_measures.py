"""Counts that describe a text's form: words, symbols, case, repeated words and lines."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from starforge.llm.text_arrays import SPACED_WORD, Texts, byte_class, gathered, mixed, span_hashes

SYMBOLS = byte_class("#*$%&|<>", False)
UPPER = byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ", False)
LOWER = byte_class("abcdefghijklmnopqrstuvwxyz", True)
DIGITS = byte_class("0123456789", False)
SHOUTS = byte_class("!?", False)
STOPS = byte_class(".,;:", False)
FIRST_BYTE = np.ones(256, bool)
FIRST_BYTE[0x80:0xC0] = False


class Measures:
    """Measures of each text of a slice, computed when first asked for."""

    def __init__(self, texts: Texts):
        self.texts = texts

    def narrowed(self, keep: np.ndarray) -> Measures:
        """The same for some of the texts; what has been counted already is not counted again."""
        lengths = np.diff(self.texts.offsets)[keep]
        out = Measures(Texts(*gathered(self.texts.data, self.texts.offsets[:-1][keep], lengths)))
        for name, value in self.__dict__.items():
            if isinstance(value, np.ndarray):
                out.__dict__[name] = value[keep]
        return out

    @cached_property
    def words(self):
        return self.texts.words()

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.counts()

    @cached_property
    def n_chars(self) -> np.ndarray:
        return self.count(FIRST_BYTE)

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self.count(SPACED_WORD & FIRST_BYTE)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count(SYMBOLS)

    def count(self, members: np.ndarray) -> np.ndarray:
        return self.texts.per_text(members[self.texts.data])

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines with a word of each text, and how many of them differ."""
        starts, ends, owner = self.texts.lines()
        filled = np.searchsorted(self.words.starts, ends) > np.searchsorted(self.words.starts, starts)
        starts, ends, owner = starts[filled], ends[filled], owner[filled]
        distinct = np.unique(span_hashes(self.texts.data, starts, ends) ^ mixed(owner.astype(np.uint64)), return_index=True)[1]
        return np.bincount(owner, minlength=len(self.texts)), np.bincount(owner[distinct], minlength=len(self.texts))

    @cached_property
    def n_lines(self) -> np.ndarray:
        return self._lines[0]

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        return self._lines[0] - self._lines[1]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside runs of three words that the text has more than once."""
        first, hashes = self.words.windows(3)
        owners = self.words.owners()
        _, run, times = np.unique(hashes ^ mixed(owners[first].astype(np.uint64)), return_inverse=True, return_counts=True)
        again = first[times[run] > 1]
        covered = np.zeros(len(owners), bool)
        for k in range(3):
            covered[again + k] = True
        return np.bincount(owners[covered], minlength=len(self.texts))
