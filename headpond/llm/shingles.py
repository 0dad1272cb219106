"""Shingle sets for a batch of texts: similarity sketches, bitmap and prefix filters, and exact Jaccard similarity."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from headpond.kernels.batches import offsets_to_run_ids, concat_ranges, starts
from headpond.llm.arrays import differs_from_previous, hash_rows, splitmix64, runs
from headpond.llm.text import TextBuffer, tokenize_whitespace

EMPTY_BIN = np.uint64(2**64 - 1)
OVERLAP_COLUMNS = 4096
SHINGLES_PER_BITMAP_WORD = 8


class ShingleSets(NamedTuple):
    """The 64-bit hashes of each text's distinct shingles, stored as a flat array with per-text offsets."""

    hashes: np.ndarray
    set_starts: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array, width: int) -> ShingleSets:
        """Build sets of ``width``-word shingles. A shorter text yields one shingle, or none if it has no words."""
        words = tokenize_whitespace(column)
        word_counts = np.diff(words.text_starts)
        padded = np.insert(
            words.hashes(),
            np.repeat(words.text_starts[1:], (width - word_counts).clip(min=0)),
            0,
        )
        shingle_counts = np.where(
            word_counts > 0, (word_counts - width + 1).clip(min=1), 0
        )
        window_hashes = hash_rows(
            padded[offset : len(padded) - width + offset + 1] for offset in range(width)
        )
        all_shingles = cls(
            window_hashes[
                concat_ranges(starts(word_counts.clip(min=width))[:-1], shingle_counts)
            ],
            starts(shingle_counts),
        )
        for shingles in all_shingles.split():
            shingles.sort()
        is_first = differs_from_previous(all_shingles.hashes)
        is_first[all_shingles.set_starts[:-1][shingle_counts > 0]] = True
        return cls(
            all_shingles.hashes[is_first], starts(is_first)[all_shingles.set_starts]
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.set_starts)

    def split(self) -> list[np.ndarray]:
        return np.split(self.hashes, self.set_starts[1:-1])

    def fingerprints(self) -> list[np.ndarray]:
        """Return two 64-bit checksums per set. Equal sets have equal checksums."""
        prefix_sums = (
            np.insert(np.cumsum(values), 0, 0)
            for values in (self.hashes, splitmix64(self.hashes))
        )
        return [np.diff(sums[self.set_starts]).view(np.int64) for sums in prefix_sums]

    def sketches(self, bins: int) -> np.ndarray:
        """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), one row of ``bins`` values per set.

        Each round hashes every shingle to a bin and a value larger than those of earlier rounds, and each bin keeps
        its minimum. After ``bins`` rounds, each further round targets one fixed bin, so no bin stays empty.
        The probability that two sets match in a bin equals their Jaccard similarity, and the number of matching
        bins obeys Chernoff bounds. A set is skipped once all its bins are filled, which takes one round for long texts.
        """
        sketches = np.full((len(self.sizes), bins), EMPTY_BIN)
        sizes = self.sizes
        active_sets = np.flatnonzero(sizes)
        for round_index, seed in enumerate(
            splitmix64(np.arange(2 * bins, dtype=np.uint64))
        ):
            if not len(active_sets):
                break
            round_hashes = splitmix64(
                self.hashes[
                    concat_ranges(self.set_starts[active_sets], sizes[active_sets])
                ]
                ^ seed
            )
            bin_ids = (
                ((round_hashes & 0xFFFF) * np.uint64(bins) >> 16).view(np.int64)
                if round_index < bins
                else round_index - bins
            )
            flat_indices = np.repeat(active_sets * bins, sizes[active_sets]) + bin_ids
            np.minimum.at(
                sketches.ravel(),
                flat_indices,
                np.uint64(round_index << 48) | round_hashes >> 16,
            )
            active_sets = active_sets[(sketches[active_sets] == EMPTY_BIN).any(axis=1)]
        return sketches

    def bitmaps(self) -> pa.Array:
        """Build an XOR bitmap for each set, in which each shingle flips one bit (Sandes et al., 2020).

        Shared shingles flip the same bits, so the Hamming distance between two bitmaps is a lower bound on the size
        of the sets' symmetric difference. The number of 64-bit words is a power of two, and XOR-folding a bitmap
        in half gives the bitmap of half the width.
        """
        widths = 64 << np.frexp(
            (self.sizes - 1).clip(min=0) // SHINGLES_PER_BITMAP_WORD
        )[1].astype(int)
        bit_offsets = starts(widths)
        bit_positions = self.hashes.view(np.int64) & np.repeat(widths - 1, self.sizes)
        bit_positions += np.repeat(bit_offsets[:-1], self.sizes)
        bits = np.zeros(bit_offsets[-1], np.uint8)
        np.add.at(bits, bit_positions, np.uint8(1))
        bits &= 1
        return (
            TextBuffer(np.packbits(bits), bit_offsets // 8).to_arrow().cast(pa.binary())
        )

    def rarest(
        self, frequencies: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply a prefix filter: keep shingles that could be the rarest one shared with a set ``threshold_pct`` similar.

        Returns the set indices, the shingle hashes, and an upper bound on the overlap for each shingle.
        """
        set_ids = offsets_to_run_ids(self.set_starts)
        order = np.lexsort((frequencies, set_ids))
        max_overlap = self.set_starts[set_ids + 1] - np.arange(len(set_ids))
        is_candidate = (100 * max_overlap >= threshold_pct * self.sizes[set_ids]) & (
            frequencies[order] > 1
        )
        return (
            set_ids[is_candidate],
            self.hashes[order[is_candidate]],
            max_overlap[is_candidate],
        )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while (
        (neighbour_roots := np.where(adjacency, roots, len(adjacency)).min(axis=1))
        < roots
    ).any():
        roots = np.minimum(roots, neighbour_roots)
        roots = roots[roots]
    return roots


def candidate_component_roots(
    bitmaps: list[bytes], sizes: np.ndarray, components: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Like :func:`similarity_component_roots`, but link pairs in different ``components`` that pass the bitmap filter."""
    bitmap_words = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
    widths = np.array([len(row) for row in bitmap_words])
    is_candidate = np.zeros((len(bitmap_words), len(bitmap_words)), bool)
    for width in set(widths.tolist()):
        left_ids = np.flatnonzero(widths == width)
        right_ids = np.flatnonzero(
            (widths >= width) & (threshold_pct * sizes <= 100 * sizes[left_ids].max())
        )
        folded = np.array(
            [
                np.bitwise_xor.reduce(bitmap_words[right_id].reshape(-1, width))
                for right_id in right_ids
            ]
        )
        for left_id in left_ids:
            hamming_distances = np.bitwise_count(folded ^ bitmap_words[left_id]).sum(
                axis=1, dtype=int
            )
            is_candidate[left_id, right_ids] = (
                100 + threshold_pct
            ) * hamming_distances <= (100 - threshold_pct) * (
                sizes[left_id] + sizes[right_ids]
            )
    return _component_roots(
        (is_candidate | is_candidate.T) & (components[:, None] != components)
    )


def similarity_component_roots(
    sets: list[np.ndarray], threshold_pct: int
) -> np.ndarray:
    """Return the lowest index in each set's connected component.

    Sets are linked if their Jaccard similarity is at least ``threshold_pct`` percent. Memory use is quadratic,
    so the number of sets must be bounded.
    """
    set_count = len(sets)
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    is_first = differs_from_previous(hashes[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_ids = np.repeat(np.arange(set_count), sizes)[order[is_shared]]
    shingle_ids = np.cumsum(is_first[is_shared]) - 1
    overlaps = np.zeros((set_count, set_count))
    for _, block in runs(shingle_ids // OVERLAP_COLUMNS):
        block_columns = shingle_ids[block] - shingle_ids[block.start]
        incidence = np.zeros((set_count, block_columns[-1] + 1), np.float32)
        incidence[set_ids[block], block_columns] = 1
        overlaps += incidence @ incidence.T
    return _component_roots(
        (100 + threshold_pct) * overlaps >= threshold_pct * (sizes[:, None] + sizes)
    )
