"""Splitting whole batches of text into hashed words with array operations.

A batch of texts is one run of UTF-8 bytes, so all its words are found and
hashed at once, without a Python object for each. The arrays take many times the
room of the text they describe, so large batches are taken in portions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(4096, 0x100000001B3, np.uint64))
_CHUNK = 1 << 18
_PORTION = 1 << 20


def portions(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in order, cut into arrays of about a megabyte; a longer text stays whole, alone."""
    if texts.nbytes > _PORTION and len(texts) > 1:
        half = len(texts) // 2
        yield from portions(texts[:half])
        yield from portions(texts[half:])
    else:
        yield texts


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's first byte plus the end. Null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(
    data: np.ndarray, bounds: np.ndarray, fold: np.ndarray, kind: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word; ``bounds`` are the first bytes of the texts.

    ``fold`` maps each byte to the one that is hashed, or 0 between words.
    ``kind`` may map bytes to classes that never share a word.
    """
    kind = (fold > 0).astype(np.uint8) if kind is None else kind
    parts, at = [], 0
    while at < len(data):
        end = min(at + _CHUNK, len(data))
        while end < len(data) and fold[data[end]]:  # never cut a word
            step = data[end : end + _CHUNK]
            gap = np.flatnonzero(fold[step] == 0)
            end += int(gap[0]) if len(gap) else len(step)
        folded, kinds = fold[data[at:end]], kind[data[at:end]]
        inside = folded > 0
        first = inside.copy()
        first[1:] &= kinds[1:] != kinds[:-1]
        cut = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)] - at
        first[cut] = inside[cut]
        starts = np.flatnonzero(first)
        if len(starts):
            last = inside.copy()
            last[:-1] &= (kinds[1:] != kinds[:-1]) | first[1:]
            place = np.arange(len(folded))
            place[starts[0] :] -= np.repeat(starts, np.diff(starts, append=len(folded)))
            hashes = np.add.reduceat(folded * _POWERS[place & 4095], starts)
            parts.append((starts + at, np.flatnonzero(last) + 1 + at, (hashes ^ (hashes >> np.uint64(29))) * ODD))
        at = end
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))
