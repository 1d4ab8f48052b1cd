"""64-bit hashes of many pieces of one byte buffer at once, in numpy."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: A random 64-bit value for each byte, the same in every process.
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for every pair; equal bytes have equal hashes wherever they stand."""
    powers = np.full(len(data) + 1, _BASE, np.uint64)
    inverse = np.full(len(data) + 1, _INVERSE, np.uint64)
    powers[0] = inverse[0] = 1
    powers, inverse = np.cumprod(powers), np.cumprod(inverse)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive bytes."""
    count = max(0, len(data) - size + 1)
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = out * _BASE + _BYTES[data[k:k + count]]
    return mix(out)


def sequence_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive hashes."""
    count = max(0, len(values) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = mix(out * _BASE + values[k:k + count])
    return out
