"""Word, line and shingle arithmetic over Arrow string columns with numpy.

Text stays in the UTF-8 buffer that Arrow hands over.  Character classes whose ASCII
members are listed and that treat every other character alike can be decided byte by
byte, so one table lookup per byte finds all words of a batch, and prefix sums hash them.
Long batches are cut into slices of whole texts; memory follows SLICE_BYTES or the
longest single text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000
_CHUNK = 1 << 16
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_NEXT_WORD = np.uint64(0xD6E8FEB86659FD93)


def byte_class(ascii_members: str, others: bool) -> np.ndarray:
    """A 256-entry table: True for the given ASCII characters, `others` for non-ASCII bytes."""
    table = np.zeros(256, bool)
    table[[ord(c) for c in ascii_members]] = True
    table[128:] = others
    return table


#: Words are runs of anything but ASCII white space.
SPACED_WORD = ~byte_class(" \t\n\v\f\r", False)
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
PLAIN_WORD = byte_class("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", True)


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return values


EXACT_BYTES = _byte_values()
#: The same values with A-Z standing for a-z.
FOLDED_BYTES = EXACT_BYTES.copy()
FOLDED_BYTES[65:91] = FOLDED_BYTES[97:123]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_STEP, 2 * _CHUNK), _powers(_STEP_INVERSE, 2 * _CHUNK)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = EXACT_BYTES) -> np.ndarray:
    """64-bit hash of each span of bytes; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        first = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, first + _CHUNK, "right")))
        n = int(ends[high - 1] - first)
        up, down = (_UP, _DOWN) if n < len(_UP) else (_powers(_STEP, n + 1), _powers(_STEP_INVERSE, n + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[first:first + n]] * up[:n], out=sums[1:])
        a, b = starts[low:high] - first, ends[low:high] - first
        out[low:high] = (sums[b] - sums[a]) * down[a]
        low = high
    return mixed(out + (ends - starts).astype(np.uint64))


class Texts:
    """A slice of texts: their bytes, and where each text starts and ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def words(self, members: np.ndarray = SPACED_WORD, values: np.ndarray = EXACT_BYTES) -> Words:
        inside = members[self.data]
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        filled = self.offsets[1:] > self.offsets[:-1]
        before[self.offsets[:-1][filled]] = False
        after[self.offsets[1:][filled] - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets), span_hashes(self.data, starts, ends, values))

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every \\n-separated line, and its text's position; empty texts have one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        owner = np.concatenate([np.arange(len(self)), np.searchsorted(self.offsets, breaks, "right") - 1])
        order = np.lexsort((starts, owner))
        starts, owner = starts[order], owner[order]
        ends = np.empty_like(starts)
        ends[:-1] = starts[1:] - 1
        last = np.flatnonzero(np.diff(owner, append=len(self)))
        ends[last] = self.offsets[1:]
        return starts, ends, owner


class Words:
    """All words of a slice; text i has the words offsets[i] up to offsets[i + 1]."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, hashes: np.ndarray):
        self.texts, self.starts, self.ends, self.offsets, self.hashes = texts, starts, ends, offsets, hashes

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.texts)), self.counts())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of `size` words within one text."""
        room = np.repeat(self.offsets[1:], self.counts()) - np.arange(len(self.starts))
        first = np.flatnonzero(room >= size)
        total = np.zeros(len(first), np.uint64)
        for k in range(size):
            total = total * _NEXT_WORD + self.hashes[first + k]
        return first, mixed(total + np.uint64(size))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every shingle; a text of fewer words is one shingle."""
        parts = [self.windows(size)]
        counts = self.counts()
        for n in range(1, size):
            if (short := np.flatnonzero(counts == n)).size:
                first, hashes = self.windows(n)
                keep = np.isin(first, self.offsets[:-1][short])
                parts.append((first[keep], hashes[keep]))
        first, hashes = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(first, kind="stable")
        return first[order], hashes[order]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into (from, to, texts) of about `size` bytes; nulls count as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        high = min(high, len(column))
        yield low, high, Texts(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        low = high


def gathered(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate data[start:start + length] for each pair; also the offsets of the pieces."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])], offsets


def list_column(offsets: np.ndarray, values: pa.Array, missing: np.ndarray | None = None) -> pa.Array:
    """An Arrow list column from offsets and values; rows flagged as missing are null."""
    mask = None if missing is None else pa.array(missing)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=mask)
