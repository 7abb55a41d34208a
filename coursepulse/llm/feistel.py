"""A keyed permutation of any integer range, computed without a lookup table or a sort."""

from hashlib import blake2b

import numpy as np


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def permute(numbers: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``numbers`` through the permutation of ``range(size)`` determined by ``key``.

    An eight-round Feistel network permutes a domain rounded up to a power of four. Out-of-range
    outputs are permuted again until in range (cycle-walking; Black and Rogaway, CT-RSA 2002).
    """
    if len(numbers) and not 0 <= numbers.min() <= numbers.max() < size:
        raise ValueError(f"numbers must lie in [0, {size})")
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    half_mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(blake2b(key.encode()).digest(), "<u8")
    permuted = numbers.astype(np.uint64)
    pending = np.arange(len(numbers))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & half_mask
        for round_key in round_keys:
            left, right = right, left ^ (_mix64(right + round_key) & half_mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)
