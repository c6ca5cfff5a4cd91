"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) for sorted sets of integers."""

import math

import numpy as np


def encode(values: np.ndarray, range_size: int) -> bytes:
    """Delta-encode ascending `values` below `range_size`: all remainders in binary, then all quotients in unary."""
    bit_width = _remainder_bits(len(values), range_size)
    deltas = np.diff(values, prepend=0)
    remainders = (deltas[:, None] >> np.arange(bit_width) & 1).astype(np.uint8)
    stop_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    return np.packbits(np.append(remainders, quotients)).tobytes()


def decode(encoded: bytes, count: int, range_size: int) -> np.ndarray:
    """Decode the original `count` values from the output of `encode`."""
    bit_width = _remainder_bits(count, range_size)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8))
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)


def _remainder_bits(count: int, range_size: int) -> int:
    """Return the remainder bit width. For uniform values, the optimal divisor is about ln 2 times the mean delta."""
    return max(0, round(math.log2(math.log(2) * range_size / count)))
