"""Sliding-window hashes and minima over arrays of unsigned 64-bit integers."""

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in which every input bit affects every output bit."""
    values = values * _FIRST
    values ^= values >> np.uint64(32)
    values *= _SECOND
    values ^= values >> np.uint64(29)
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` values."""
    return mix_hash(
        _sliding_reduce(values, width, lambda left, right: mix_hash(left) + right)
    )


def substring_hashes(data: bytes, width: int) -> np.ndarray:
    """Return a fast hash of each ``width``-byte substring. Use for partitioning, not equality."""
    stride = max(size for size in (1, 2, 4, 8) if size <= width)
    words = np.ndarray(
        len(data) - stride + 1, f"<u{stride}", data, strides=(1,)
    ).astype(np.uint64)
    return _sliding_reduce(
        mix_hash(words), width, lambda left, right: left * _FIRST + right, stride
    )


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _sliding_reduce(values, width, np.minimum)


def _sliding_reduce(
    values: np.ndarray, width: int, combine, current_width: int = 1
) -> np.ndarray:
    """Reduce sliding windows by doubling their width each pass; the final halves may overlap."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
