"""Approximate substring search using bit-parallel edit distance (Myers, JACM 1999)."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from typing import TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)


def position_masks(pattern: Iterable[Hashable]) -> dict[Hashable, int]:
    """Map each symbol to a bitmask of its positions in ``pattern``; absent symbols map to 0."""
    masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        masks[symbol] |= 1 << position
    return masks


def end_distances(masks: Iterable[Bits], pattern_length: Bits) -> Iterator[Bits]:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    ``masks`` holds the position mask of each text symbol. Use Python integers for a single pattern
    of any length, or uint64 arrays for vectorised searches with patterns of up to 64 symbols.
    """
    high_bit = pattern_length - 1
    all_ones = (((1 << high_bit) - 1) << 1) | 1
    # vp/vn and hp/hn mark the +1/-1 vertical and horizontal deltas; d0 marks zero diagonal deltas.
    vp = all_ones
    vn = all_ones ^ all_ones
    distance = pattern_length
    for match_mask in masks:
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & all_ones
        hp, hn = vn | (all_ones ^ (d0 | vp)), vp & d0
        distance = distance + (hp >> high_bit) - (hn >> high_bit)
        hp = (hp << 1) & all_ones
        hn = (hn << 1) & all_ones
        vp, vn = hn | (all_ones ^ (d0 | hp)), hp & d0
        yield distance


def _find_best_end(pattern: str, text: str) -> tuple[int, int]:
    masks = map(position_masks(pattern).__getitem__, text)
    distances = [len(pattern), *end_distances(masks, len(pattern))]
    return (min_distance := min(distances)), distances.index(min_distance)


def find_best_match(
    pattern: str, text: str, max_edits: int
) -> tuple[int, int, int] | None:
    """Return (distance, start, end) of the closest substring, or None if over ``max_edits``.

    Ties are broken by the earliest end offset, then by the shortest substring.
    """
    distance, end = _find_best_end(pattern, text)
    if distance > max_edits:
        return None
    reversed_window = text[max(0, end - len(pattern) - distance) : end][::-1]
    return distance, end - _find_best_end(pattern[::-1], reversed_window)[1], end
