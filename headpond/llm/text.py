"""Vectorized tokenization and hashing of text columns stored as contiguous UTF-8 byte arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headpond.kernels.batches import concat_ranges, starts
from headpond.llm.arrays import slice_by_size, splitmix64

SLICE_BYTES = 2**20
ROW_BYTES = 64
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class ByteSpans(NamedTuple):
    """Byte ranges in ``data``, ordered by text. ``text_starts`` holds the index of each text's first span."""

    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    def _blocks(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return windows[offsets] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each span as a little-endian integer."""
        return self._blocks(self.begins, self.ends - self.begins)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        sizes = self.ends - self.begins
        hashes = splitmix64(self.heads()) + sizes.view(np.uint64)
        long_spans = np.flatnonzero(sizes > 8)
        block_counts = (sizes[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, block_counts)
        offsets = 8 * concat_ranges(np.ones_like(long_spans), block_counts)
        blocks = self._blocks(
            self.begins[span_ids] + offsets, sizes[span_ids] - offsets
        )
        hashes[long_spans] += np.add.reduceat(
            splitmix64(blocks + splitmix64(offsets.view(np.uint64))),
            starts(block_counts)[:-1],
        )
        return splitmix64(hashes)

    def to_arrow(self) -> pa.Array:
        sizes = self.ends - self.begins
        data = (
            self.data
            if sizes.sum() == len(self.data)
            else self.data[concat_ranges(self.begins, sizes)]
        )
        return TextBuffer(data, starts(sizes)).to_arrow()


class TextBuffer(NamedTuple):
    """A text column as a byte buffer. ``bounds`` holds each text's start offset, followed by the final end offset."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> TextBuffer:
        if not len(column):
            return cls(np.empty(0, np.uint8), starts([]))
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        return pa.LargeStringArray.from_buffers(
            len(self.bounds) - 1, *map(pa.py_buffer, (self.bounds, self.data))
        )

    def bytes_where(self, predicate: Callable[[str], bool]) -> np.ndarray:
        """Return a boolean mask of the bytes belonging to characters that satisfy ``predicate``."""
        lookup_table = bytes(predicate(chr(code_point)) for code_point in range(256))
        mask = np.frombuffer(bytearray(self.data).translate(lookup_table), bool)
        non_ascii = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        distinct = np.unique(code_points)
        char_mask = np.array(
            [predicate(chr(code_point)) for code_point in distinct.tolist()], bool
        )[np.searchsorted(distinct, code_points)]
        mask[non_ascii] = np.repeat(
            char_mask, 2 + (code_points >= 0x800).astype(int) + (code_points >= 0x10000)
        )
        return mask

    def spans_of(self, mask: np.ndarray) -> ByteSpans:
        """Return the maximal runs of bytes selected by ``mask`` within each text."""
        continues_span = np.zeros(len(mask) + 1, bool)
        continues_span[1:-1] = mask[1:] & mask[:-1]
        continues_span[self.bounds] = False
        first_indices = np.flatnonzero(mask & ~continues_span[:-1])
        last_indices = np.flatnonzero(mask & ~continues_span[1:])
        return ByteSpans(
            self.data,
            first_indices,
            last_indices + 1,
            np.searchsorted(first_indices, self.bounds),
        )

    def cut_at(self, offsets: np.ndarray) -> ByteSpans:
        """Split the whole buffer into spans at ``offsets`` and at text boundaries."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[offsets] = is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        return ByteSpans(
            self.data,
            boundaries[:-1],
            boundaries[1:],
            np.searchsorted(boundaries, self.bounds),
        )


def tokenize_whitespace(column: pa.Array) -> ByteSpans:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    texts = TextBuffer.from_arrow(pc.ascii_lower(column))
    return texts.spans_of(
        (texts.data != 0x20) & ((texts.data < 0x09) | (texts.data > 0x0D))
    )


def tokenize_alphanumeric(column: pa.Array) -> ByteSpans:
    """Tokenize into case-normalized runs of Unicode letters, marks and digits."""
    texts = TextBuffer.from_arrow(
        pc.replace_substring(pc.utf8_lower(column), "ß", "ss")
    )
    return texts.spans_of(
        texts.bytes_where(lambda char: unicodedata.category(char)[0] in "LMN")
    )


def iter_row_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``limit`` bytes of text each, to bound a task's memory use."""
    return slice_by_size(
        pc.binary_length(column).fill_null(0).to_numpy() + ROW_BYTES, limit
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_row_slices` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_row_slices(batch["text"], limit)
    )
