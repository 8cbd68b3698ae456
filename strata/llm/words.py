"""Words of whole Arrow text columns as numpy arrays of 64-bit fingerprints.

Separators are ASCII bytes, so UTF-8 text is cut without decoding it.  A batch is
worked through in slices of about a megabyte of text: temporary arrays stay small
however many rows or bytes a batch has, and a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = bytes([0x20, *range(0x09, 0x0E)])
NEWLINE = b"\n"
SLICE_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_FOLDED_BYTES = np.arange(256, dtype=np.uint8)
_FOLDED_BYTES[ord("A"):ord("Z") + 1] += 32


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of each stretch ``starts[i]:ends[i]`` of codes: a polynomial, from prefix sums."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_STEP, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_STEP_INVERSE, len(codes) + 1)[starts])


class Words:
    """The words of some texts: byte ranges, fingerprints, and where each text's words begin.

    Text ``i`` owns words ``first[i]:first[i + 1]``; null has none.
    """

    def __init__(self, texts: pa.Array, separators: bytes = SPACE, fold_case: bool = False):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[ends[0]:ends[-1]] if raw and ends[-1] > ends[0] else np.zeros(0, np.uint8)
        self.text_ends = ends - ends[0]
        apart = np.zeros(256, bool)
        apart[list(separators)] = True
        inside = ~apart[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        cuts = self.text_ends[(self.text_ends > 0) & (self.text_ends < len(inside))]
        before[cuts] = False
        after[cuts - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, self.text_ends)
        self._inside = inside
        self._fold_case = fold_case
        self._codes = _FOLDED_CODES if fold_case else _BYTE_CODES

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A fingerprint of each word."""
        return span_hashes(self._codes[self.data], self.starts, self.ends)

    def letters(self) -> np.ndarray:
        """The bytes of all words, without anything between them."""
        letters = self.data[self._inside]
        return _FOLDED_BYTES[letters] if self._fold_case else letters

    def strings(self) -> pa.Array:
        """The words themselves."""
        return text_array(self.letters(), self.ends - self.starts)


def text_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Strings of the given byte lengths that follow each other in ``data``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(data))


def cut(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``data`` that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return data[np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())]


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of every ``size`` consecutive words; run ``i`` begins at word ``i``."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    runs = words[:n].copy()
    for k in range(1, size):
        runs *= np.uint64(_STEP)
        runs += words[k:k + n]
    return mix(runs)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words, sorted; a shorter text is one run of all its words."""
    hashes = words.hashes()
    runs = run_hashes(hashes, size)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        whole = runs[a:b - size + 1] if b - a >= size else run_hashes(hashes[a:b], b - a)
        sets.append(np.unique(whole) if b > a else np.zeros(0, np.uint64))
    return sets


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column``; a longer text comes alone."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for a, b in zip(edges[:-1], edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)
