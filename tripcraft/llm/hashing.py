"""Fingerprints of many words or passages at once, with numpy.

A running sum over a text's bytes, each weighted by a power of an odd base, gives
the fingerprint of any stretch as a difference of two sums. All arithmetic wraps
at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tripcraft.llm.arrow import text_bytes

#: Bytes of text worked on at once; a longer text is worked on alone.
CHUNK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(max(n, 2 * len(_powers[which])), _BASE if which == "up" else pow(_BASE, -1, 2**64), np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps)
    return _powers[which][:n]


def running_sum(data: np.ndarray) -> np.ndarray:
    """Sums that ``fingerprint`` takes differences of; one more entry than bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _power("up", len(data)), out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the stretches from each start to its end."""
    return mix((sums[ends] - sums[starts]) * _power("down", len(sums))[starts] + (ends - starts).astype(np.uint64))


def windows(sums: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all stretches of ``size`` bytes, by start."""
    if len(sums) <= size:
        return np.zeros(0, np.uint64)
    return mix((sums[size:] - sums[:-size]) * _power("down", len(sums))[: len(sums) - size])


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows of a batch in groups of about ``limit`` bytes: first row, end row, bytes, where each text begins."""
    data, places = text_bytes(batch.column(column))
    first = 0
    while first < len(places) - 1:
        end = max(first + 1, int(np.searchsorted(places, places[first] + limit, side="right")) - 1)
        yield first, end, data[places[first] : places[end]], places[first : end + 1] - places[first]
        first = end


def word_bounds(is_word: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of word bytes, and how many words come before each text (plus all).

    Words end with their text.
    """
    inner = np.zeros(len(is_word) + 1, bool)
    inner[1:-1] = is_word[1:] & is_word[:-1]
    inner[places] = False
    starts = np.flatnonzero(is_word & ~inner[:-1])
    ends = np.flatnonzero(is_word & ~inner[1:]) + 1
    return starts, ends, np.searchsorted(starts, places)
