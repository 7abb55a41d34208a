"""Detect benchmark contamination in documents with approximate substring matching.

An item that allows k edits is split into k + 1 pieces, at least one of which must match exactly
(Wu and Manber, CACM 1992). A single Aho-Corasick scan finds the pieces of all items, and Myers'
bit-parallel edit distance verifies each hit: first against a small group of adjacent pieces
(Navarro and Baeza-Yates, IPL 1999), then against the whole item. There are no false negatives
within the edit budget.

Items are broadcast in blocks of bounded size, so the documents are not shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, islice, pairwise
from unicodedata import east_asian_width

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, size, struct

from coursepulse.llm.batches import map_batches
from coursepulse.llm.corpus import text_key, whole_text
from coursepulse.llm.edit_distance import find_best_match, end_distances, position_masks
from coursepulse.operators.reuse import add_optimizer_barrier, prepare_lookup_for_join

ERROR_RATE = 0.1
MIN_ITEM_CHARS = 20
BLOCK_CHARS = 2_000_000

MATCH_SCHEMA = (
    "struct<item_id: bigint, distance: int, item_chars: int, start: int, end: int,"
    " is_short: boolean>"
)
# A wide (CJK) character carries roughly as much information as this many letters.
WIDE_LETTERS = 3
PIECES_PER_GROUP = 3
# The first verification pass buckets characters into this many classes. Collisions cannot cause
# false negatives.
CHARACTER_CLASSES = 64
HIT_BATCH_SIZE = 8192
# Candidate start offsets are rounded down to a multiple of this to deduplicate hits of one match.
START_GRID = 16

Item = tuple[str, list[int | None]]


def normalise(text: str) -> str:
    """Case-fold and collapse whitespace so that neither counts towards the edit distance."""
    return " ".join(text.casefold().split())


def _is_short(item_text: str, min_chars: int) -> bool:
    """Return whether an item is short enough to match a document by chance."""
    char_weights = (
        WIDE_LETTERS if east_asian_width(c) == "W" else 1 for c in item_text[:min_chars]
    )
    return sum(char_weights) < min_chars


def _original_offsets(text: str) -> np.ndarray:
    """Map each character of the normalised text to its offset in ``text``."""
    casefolded = text.casefold()
    offsets = np.arange(len(text))
    if len(casefolded) != len(text):
        offsets = np.repeat(offsets, [len(character.casefold()) for character in text])
    is_non_space = ~np.char.isspace(
        np.frombuffer(casefolded.encode("utf-32-le"), "<U1")
    )
    return offsets[is_non_space | np.r_[False, is_non_space[:-1]]]


def _split_boundaries(length: int, num_parts: int) -> list[int]:
    return [i * length // num_parts for i in range(num_parts + 1)]


class ItemIndex:
    """An Aho-Corasick index over a block of normalised items, with bitmasks to verify hits."""

    def __init__(self, items: list[Item], error_rate: float, min_chars: int = 0):
        self.items = items
        self.budgets = [
            int(len(text) * error_rate + 1e-9) if len(text) >= min_chars else 0
            for text, _ in items
        ]
        self.is_short = [_is_short(text, min_chars) for text, _ in items]
        groups = []
        masks = []
        postings = defaultdict(list)
        for item_idx, (text, _) in enumerate(items):
            for bounds in self._groups(len(text), self.budgets[item_idx]):
                for start, end in pairwise(bounds):
                    postings[text[start:end]].append((len(groups), end - 1 - bounds[0]))
                pattern = [
                    ord(c) % CHARACTER_CLASSES
                    for c in text[bounds[0] : bounds[-1]][:64]
                ]
                class_masks = map(
                    position_masks(pattern).__getitem__, range(CHARACTER_CLASSES)
                )
                masks.append(np.fromiter(class_masks, np.uint64))
                groups.append((item_idx, bounds[0], len(pattern), len(bounds) - 2))
        self.groups = np.array(groups)
        self.masks = np.array(masks)
        self.owners = np.array(list(chain.from_iterable(postings.values())))
        self.first_owners = np.cumsum([0, *map(len, postings.values())])
        self.pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self.pieces.add_word(piece, piece_id)
        self.pieces.make_automaton()

    @staticmethod
    def _groups(length: int, max_edits: int) -> list[list[int]]:
        """Return piece boundaries by group. In any match, some group has fewer edits than pieces."""
        num_pieces = max_edits + 1
        piece_bounds = _split_boundaries(length, num_pieces)
        group_size = min(PIECES_PER_GROUP, max(1, 64 // -(-length // num_pieces)))
        group_bounds = _split_boundaries(num_pieces, -(-num_pieces // group_size))
        return [
            piece_bounds[first : last + 1] for first, last in pairwise(group_bounds)
        ]

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of exact piece hits as (inclusive end offsets, group ids, group starts)."""
        hit_stream = chain.from_iterable(self.pieces.iter(text) if self.items else ())
        while len(
            hits := np.fromiter(islice(hit_stream, 2 * HIT_BATCH_SIZE), np.int64)
        ):
            positions, piece_ids = hits[::2], hits[1::2]
            posting_ends = self.first_owners[piece_ids + 1]
            cum_counts = np.cumsum(posting_ends - self.first_owners[piece_ids])
            # Many items may share a piece, so the hits are also expanded in bounded batches.
            for batch_start in range(0, cum_counts[-1], HIT_BATCH_SIZE):
                indices = np.arange(
                    batch_start, min(batch_start + HIT_BATCH_SIZE, cum_counts[-1])
                )
                hit_idx = np.searchsorted(cum_counts, indices, side="right")
                group_ids, offsets = self.owners[
                    posting_ends[hit_idx] - cum_counts[hit_idx] + indices
                ].T
                yield positions[hit_idx], group_ids, positions[hit_idx] - offsets

    def _candidates(self, texts: list[str]) -> dict[tuple[int, int], set[int]]:
        """Return approximate start offsets of candidate matches, keyed by (row, item index)."""
        concatenated = "\n".join(texts)
        classes = (
            np.frombuffer(concatenated.encode("utf-32-le"), np.uint8)[::4]
            % CHARACTER_CLASSES
        )
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        candidates = defaultdict(set)
        for positions, group_ids, starts in self._hits(concatenated):
            item_indices, offsets, lengths, max_edits = self.groups[group_ids].T
            window = (
                self.masks[
                    group_ids, classes.take(starts - max_edits + step, mode="clip")
                ]
                for step in range((lengths + 2 * max_edits).max())
            )
            is_match = (
                reduce(np.minimum, end_distances(window, lengths.astype(np.uint64)))
                <= max_edits
            )
            rows = np.searchsorted(text_starts, positions, side="right") - 1
            item_starts = (
                (starts - offsets - text_starts[rows]) // START_GRID * START_GRID
            )
            for row, item_idx, start in np.c_[rows, item_indices, item_starts][
                is_match
            ].tolist():
                candidates[row, item_idx].add(start)
        return candidates

    def _verify(
        self, text: str, item_idx: int, starts: set[int]
    ) -> tuple[int, int, int] | None:
        """Return an item's best match near ``starts``, merging windows to avoid rescanning."""
        pattern = self.items[item_idx][0]
        max_edits = self.budgets[item_idx]
        windows: list[list[int]] = []
        for start in sorted(starts):
            lo, hi = max(0, start - max_edits), max(
                0, start + START_GRID + len(pattern) + max_edits
            )
            if windows and lo <= windows[-1][1]:
                windows[-1][1] = hi
            else:
                windows.append([lo, hi])
        matches = (
            (match[0], lo + match[1], lo + match[2])
            for lo, hi in windows
            if (match := find_best_match(pattern, text[lo:hi], max_edits))
        )
        return min(matches, default=None)

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return, for each text, the best match of every item found in it."""
        normalised = [normalise(text) for text in texts]
        matches: list[list[tuple]] = [[] for _ in texts]
        offset_maps: dict[int, np.ndarray] = {}
        for (row, item_idx), starts in self._candidates(normalised).items():
            if match := self._verify(normalised[row], item_idx, starts):
                if row not in offset_maps:
                    offset_maps[row] = _original_offsets(texts[row])
                (distance, start, end), (pattern, item_ids) = (
                    match,
                    self.items[item_idx],
                )
                span = int(offset_maps[row][start]), int(offset_maps[row][end - 1]) + 1
                match_fields = distance, len(pattern), *span, self.is_short[item_idx]
                matches[row] += [(item_id, *match_fields) for item_id in item_ids]
        return matches


def _iter_item_blocks(
    benchmark_df: DataFrame, min_chars: int, block_chars: int
) -> Iterator[list[Item]]:
    """Yield one or more blocks of about ``block_chars``, skipping duplicate and short items."""
    block, current_chars = defaultdict(list), 0
    items_df = benchmark_df.select("item_id", whole_text().alias("text")).distinct()
    total_chars = items_df.agg(F.sum(F.length("text"))).first()[0] or 0
    for item_id, text in items_df.repartition(
        total_chars // block_chars + 1, "text"
    ).toLocalIterator():
        if (text := normalise(text)) and not _is_short(text, min_chars):
            if current_chars >= block_chars:
                yield list(block.items())
                block, current_chars = defaultdict(list), 0
            block[text].append(item_id)
            current_chars += len(text)
    yield list(block.items())


def _find_best_matches(
    spark: SparkSession, items: list[Item], error_rate: float, min_chars: int
) -> Column:
    """Return an array column with the best match of each item found in a row's ``text``."""
    if not 0 <= error_rate <= 0.5:
        raise ValueError(f"error_rate must lie in [0, 0.5]: {error_rate}")
    broadcast_items = spark.sparkContext.broadcast(items)

    def init_task() -> Callable[[pa.Array], list]:
        index = ItemIndex(broadcast_items.value, error_rate, min_chars)
        return lambda texts: index.search(texts.to_pylist())

    return map_batches(init_task, f"array<{MATCH_SCHEMA}>", whole_text())


def _search_block(
    documents_df: DataFrame, items: list[Item], error_rate: float, min_chars: int
) -> DataFrame:
    matches = _find_best_matches(
        documents_df.sparkSession, items, error_rate, min_chars
    )
    matches_df = documents_df.select("doc_id", "text", matches.alias("matches"))
    contaminated_df = add_optimizer_barrier(matches_df, ["matches"]).filter(
        "size(matches) > 0"
    )
    return contaminated_df.withColumn("text_key", text_key(whole_text())).select(
        "doc_id", inline("matches"), "text_key"
    )


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    error_rate: float = ERROR_RATE,
    min_chars: int = MIN_ITEM_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    An item of ``item_chars`` normalised characters allows ``floor(error_rate * item_chars)`` edits.
    Each row has ``doc_id``, ``item_id``, ``text_key`` and the best match: its ``distance``, and its
    ``start`` and ``end`` offsets in the original text. Ties resolve to the first match. Items are
    deduplicated, and null or blank items never match. The corpus is scanned once per
    ``block_chars`` characters of benchmark text.

    Items shorter than ``min_chars`` must match exactly. Their rows are flagged ``is_short``,
    because an answer such as "Yes." is not evidence of contamination. For this flag a CJK
    character counts as three, since a few of them can form a complete question.

    Duplicate documents and documents with a null id each produce their own rows; null or empty
    documents produce none. Other columns are ignored. The result is empty if either input is.
    """
    blocks = _iter_item_blocks(benchmark_df, 0, block_chars)
    match_dfs = (
        _search_block(documents_df, items, error_rate, min_chars) for items in blocks
    )
    return reduce(DataFrame.unionByName, match_dfs)


def decontaminate(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    error_rate: float = ERROR_RATE,
    min_chars: int = MIN_ITEM_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop rows matched by ``find_contamination``, ignoring short items and keeping all columns.

    The first block of items is applied as a filter, so a single-block benchmark needs one scan and
    no shuffle. A task holds only one index in memory, so further blocks are searched separately
    and their matches removed with an anti join.
    """
    blocks = _iter_item_blocks(benchmark_df, min_chars, block_chars)
    matches = _find_best_matches(
        documents_df.sparkSession, next(blocks), error_rate, min_chars
    )
    filtered_df = documents_df.filter(size(matches) == 0)
    match_dfs = [
        _search_block(documents_df, items, error_rate, min_chars) for items in blocks
    ]
    if not match_dfs:
        return filtered_df
    matched_keys_df = (
        reduce(DataFrame.unionByName, match_dfs).select("text_key").distinct()
    )
    keyed_df = filtered_df.select(
        text_key(whole_text()).alias("text_key"), struct("*").alias("row")
    )
    return keyed_df.join(
        prepare_lookup_for_join(matched_keys_df), "text_key", "left_anti"
    ).select("row.*")
