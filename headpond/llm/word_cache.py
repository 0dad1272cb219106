"""Per-worker cache of token ids by word, backed by fixed-size flat arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headpond.kernels.batches import unnest
from headpond.llm.arrays import to_list_array
from headpond.llm.text import ByteSpans, TextBuffer

BYTES_PER_WORD = 12
SLOTS_PER_WORD = 4


class WordCache:
    """A direct-mapped cache of up to ``size`` words. Each hash slot points to the last word inserted there.

    A hit requires an exact byte match. The cache is cleared when it fills up.
    """

    def __init__(self, size: int):
        self._slots = np.zeros(SLOTS_PER_WORD * size, np.int32)
        self._bytes, self._ids = (
            np.empty(BYTES_PER_WORD * size, dtype) for dtype in (np.uint8, np.int32)
        )
        self._byte_starts, self._id_starts = np.zeros((2, size + 2), np.int32)
        # Unused slots point to entry 0, which is reserved for the empty word.
        self._count = 1

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        data, bounds = TextBuffer.from_arrow(words)
        hashes = ByteSpans(
            data, bounds[:-1], bounds[1:], np.arange(len(bounds))
        ).hashes()
        return ((hashes >> 32) * np.uint64(len(self._slots)) >> 32).view(np.int64)

    def get(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, or null on a cache miss."""
        entries = self._slots[self._slots_of(words)]
        used = slice(self._count + 1)
        cached = pa.StringArray.from_buffers(
            self._count, *map(pa.py_buffer, (self._byte_starts[used], self._bytes))
        )
        is_miss = np.asarray(pc.not_equal(cached.take(entries), words), bool)
        return to_list_array(self._ids, self._id_starts[used]).take(
            pa.array(entries, mask=is_miss)
        )

    def put(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache words with their token ids. Batches that exceed the total capacity are skipped."""
        (data, byte_starts), (ids, id_starts) = TextBuffer.from_arrow(words), unnest(
            ids
        )
        if len(words) > len(self._byte_starts) - 2 or len(data) > len(self._bytes):
            return
        end = self._count + len(words)
        if end >= len(self._byte_starts) or self._byte_starts[self._count] + len(
            data
        ) > len(self._bytes):
            self._slots[:], self._count, end = 0, 1, 1 + len(words)
        for buffer, buffer_starts, values, value_starts in (
            (self._bytes, self._byte_starts, data, byte_starts),
            (self._ids, self._id_starts, ids, id_starts),
        ):
            buffer_starts[self._count : end + 1] = (
                buffer_starts[self._count] + value_starts
            )
            buffer[buffer_starts[self._count] : buffer_starts[end]] = values
        start, self._count = self._count, end
        self._slots[self._slots_of(words)] = np.arange(start, end)
