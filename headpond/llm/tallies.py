"""Sum aggregation over high-cardinality keys, such as corpus n-grams, where one Spark row per key is too expensive.

Tasks pre-aggregate their input, and Spark shuffles the partial sums in compressed blocks to one task per shard.
That task can write its totals as a sorted hash array for workers to memory-map.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from headpond.kernels.batches import starts
from headpond.llm.arrays import (
    differs_from_previous,
    groups,
    hash_rows,
    splitmix64,
    downcast_unsigned,
    runs,
    argsort_hashes,
)
from headpond.llm.mapped import MappedFolder, partition_by_shard

ROWS_PER_SHARD = 1_000_000
FAN_OUT = 512
KEYS_PER_SLOT = 8
PACKED_COLUMNS_TYPE = pa.list_(pa.binary())
SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "size": pa.int64(),
        "items": PACKED_COLUMNS_TYPE,
        "sums": PACKED_COLUMNS_TYPE,
    }
)


class PartialSums(NamedTuple):
    """Unsigned integer columns: ``items`` holds the grouping keys and ``sums`` holds the aggregated values."""

    items: list[np.ndarray]
    sums: list[np.ndarray]

    @classmethod
    def joined(cls, *partials: PartialSums) -> PartialSums:
        return cls(
            *(
                [np.concatenate(chunks) for chunks in zip(*field_values)]
                for field_values in zip(*partials)
            )
        )

    def take(self, rows: np.ndarray | slice) -> PartialSums:
        return PartialSums(*([column[rows] for column in columns] for columns in self))

    def added_up(self, order: np.ndarray, group_starts: np.ndarray) -> PartialSums:
        """Sum each group into one row. ``group_starts`` holds each group's offset in the sort indices ``order``."""
        first_rows = order[group_starts]
        sums = [
            downcast_unsigned(
                np.add.reduceat(column[order], group_starts, dtype=np.uint64)
            )
            for column in self.sums
        ]
        return PartialSums([column[first_rows] for column in self.items], sums)


PartialSumsProducer = Callable[[Iterator[pa.RecordBatch]], Iterable[PartialSums]]


def choose_shard_count(spark: SparkSession, rows: int) -> int:
    """Return a shard count large enough to use all cores and fit each task's share of ``rows`` in memory."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_SHARD))


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return (splitmix64(keys) >> 32) * np.uint64(shards) >> 32


def _compress_column(column: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress a column one byte plane at a time, since the high-order bytes are mostly zero."""
    stream = compressor.compressobj(column.nbytes)
    planes = column.view(np.uint8).reshape(len(column), -1).T
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def _build_shuffle_blocks(
    partial: PartialSums, targets: np.ndarray, shards: int, stride: int
) -> pa.RecordBatch:
    """Build one shuffle block per run of ``targets``. A target spans ``stride`` shards, one of which gets the block.

    That shard is chosen only by the source partition id, so items are routed the same way if the task is retried.
    """
    compressor = zstandard.ZstdCompressor(1)
    salt = TaskContext.get().partitionId()
    blocks = []
    for target, run in runs(targets):
        items, sums = (
            [_compress_column(column, compressor) for column in columns]
            for columns in partial.take(run)
        )
        shard = target * stride + salt % min(stride, shards - target * stride)
        blocks.append(
            {"shard": shard, "size": run.stop - run.start, "items": items, "sums": sums}
        )
    return pa.RecordBatch.from_pylist(blocks, SHUFFLE_BLOCK_SCHEMA)


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[PartialSums]:
    """Decompress a task's incoming shuffle blocks into partial sums."""
    decompressor = zstandard.ZstdDecompressor()

    def decompress_column(compressed: bytes, row_count: int) -> np.ndarray:
        planes = np.frombuffer(decompressor.decompress(compressed), np.uint8).reshape(
            -1, row_count
        )
        return np.stack(planes, axis=1).view(f"u{len(planes)}").ravel()

    for batch in batches:
        for block in batch.select(SHUFFLE_BLOCK_SCHEMA.names).drop_null().to_pylist():
            yield PartialSums(
                *(
                    [
                        decompress_column(compressed, block["size"])
                        for compressed in block[field]
                    ]
                    for field in PartialSums._fields
                )
            )


def merge_partial_sums(partials: Iterable[PartialSums]) -> Iterator[PartialSums]:
    """Concatenate small batches of partial sums into larger ones, so more duplicate keys can be combined."""
    buffered, row_count = [], 0
    for partial in partials:
        buffered.append(partial)
        if (row_count := row_count + len(partial.items[0])) >= ROWS_PER_SHARD:
            yield PartialSums.joined(*buffered)
            buffered, row_count = [], 0
    if row_count:
        yield PartialSums.joined(*buffered)


def totals(
    batches: Iterable[pa.RecordBatch], item_count: int, sum_count: int
) -> tuple[int, PartialSums]:
    """Aggregate one partition of :func:`shuffle_partial_sums` output, returning its shard id and per-key totals."""
    batches = list(batches)
    empty = PartialSums(
        *([np.empty(0, np.uint8)] * count for count in (item_count, sum_count))
    )
    combined = PartialSums.joined(empty, *unpacked(batches))
    order = argsort_hashes(keys := hash_rows(combined.items))
    return batches[0]["shard"][0].as_py(), combined.added_up(
        order, np.flatnonzero(differs_from_previous(keys[order]))
    )


def _route_to_shards(
    rows: DataFrame, producer: PartialSumsProducer, partitioner: Callable, shards: int
) -> DataFrame:
    """Return shuffle blocks tagged with their destination shard.

    ``partitioner`` takes partial sums and a stride, and returns the sums sorted by target along with the targets.
    With very many shards, the shuffle runs in multiple stages to keep blocks large.
    """
    stage_count = next(n for n in range(1, 64) if FAN_OUT**n >= shards)
    fan_out = next(
        fan_out for fan_out in range(1, FAN_OUT + 1) if fan_out**stage_count >= shards
    )

    def build_stage(
        rows: DataFrame, producer: PartialSumsProducer, stride: int
    ) -> DataFrame:
        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _build_shuffle_blocks(*partitioner(partial, stride), shards, stride)
                for partial in merge_partial_sums(producer(batches))
            )

        return rows.mapInArrow(encode_blocks, from_arrow_schema(SHUFFLE_BLOCK_SCHEMA))

    for remaining_stages in range(stage_count - 1, 0, -1):
        rows, producer = (
            partition_by_shard(
                build_stage(rows, producer, fan_out**remaining_stages), shards
            ),
            unpacked,
        )
    return build_stage(rows, producer, 1)


def shuffle_partial_sums(
    rows: DataFrame, count: PartialSumsProducer, shards: int
) -> DataFrame:
    """Run ``count`` on each partition and shuffle the partial sums to one task per shard, for :func:`totals` to read.

    Keys are pre-aggregated before every shuffle stage, so even a hot key contributes only one row per batch.
    """

    def combine_by_key(
        partial: PartialSums, stride: int
    ) -> tuple[PartialSums, np.ndarray]:
        keys = hash_rows(partial.items)
        targets = assign_shards(keys, shards) // stride
        # Within a block, sort by the first item column for better compression, then by key to group equal rows.
        first_item = np.minimum(partial.items[0], np.uint64(2**16 - 1))
        order = argsort_hashes(
            (targets - targets.min()) << 55 | first_item << 39 | keys >> 47 << 22
        )
        group_starts = np.flatnonzero(differs_from_previous(keys[order]))
        return partial.added_up(order, group_starts), targets[order[group_starts]]

    return partition_by_shard(
        _route_to_shards(rows, count, combine_by_key, shards), shards
    )


def shuffle_rows(
    rows: DataFrame, producer: PartialSumsProducer, shards: int
) -> DataFrame:
    """Build blocks for ``partition_by_shard`` that route each ``producer`` row by its first item, without aggregating."""

    def sort_by_target(
        partial: PartialSums, stride: int
    ) -> tuple[PartialSums, np.ndarray]:
        targets = assign_shards(partial.items[0], shards) // stride
        order = np.argsort(downcast_unsigned(targets - targets.min()), kind="stable")
        return partial.take(order), targets[order]

    return _route_to_shards(rows, producer, sort_by_target, shards)


class SumTable(NamedTuple):
    """A lookup table of totals by 64-bit key, stored as one sorted hash array per shard.

    A directory maps a key's high bits to a slot of a few entries, so each entry stores only the key's low
    ``key_bytes`` bytes. With four bytes, the false positive rate for missing keys is about two in a billion.
    Rows of sums have low cardinality, so they are dictionary-encoded.
    """

    folder: MappedFolder
    name: str
    shards: int
    sum_count: int
    key_bytes: int = 8

    def write(self, shard: int, shard_totals: PartialSums) -> None:
        """Write the totals for one shard. Items must be distinct."""
        keys = hash_rows(shard_totals.items)
        slot_count = len(keys) // KEYS_PER_SLOT + 1
        slots = self._slot_of(keys, slot_count)
        stored_keys = keys.astype(f"u{self.key_bytes}")
        spare_bits = 32 - slot_count.bit_length()
        order = argsort_hashes(
            keys
            if self.key_bytes == 8
            else (slots.view(np.uint64) << 32 | stored_keys) << spare_bits
        )
        codes = pa.array(hash_rows(shard_totals.sums)).dictionary_encode()
        row_by_code = np.zeros(len(codes.dictionary), int)
        row_by_code[codes.indices] = np.arange(len(keys))
        self.folder.write(
            f"{self.name}-{shard}",
            directory=downcast_unsigned(
                starts(np.bincount(slots, minlength=slot_count))
            ),
            keys=stored_keys[order],
            codes=downcast_unsigned(codes.indices.to_numpy())[order],
            sums=np.stack([column[row_by_code] for column in shard_totals.sums], axis=1)
            .astype(np.int64)
            .ravel(),
        )

    def all_sums(self, shard: int) -> np.ndarray:
        """Return all sums in a shard, one row per entry."""
        arrays = self.folder.read(f"{self.name}-{shard}")
        return arrays["sums"].to_numpy().reshape(-1, self.sum_count)[arrays["codes"]]

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a per-task function that looks up rows of sums by ``hash_rows`` key. Missing keys return zeros."""
        read = self.folder.reader()
        row_dtype = f"V{8 * self.sum_count}"

        def lookup_sums(keys: np.ndarray) -> np.ndarray:
            sums = np.zeros((len(keys), self.sum_count), np.int64)
            for shard, key_indices in groups(assign_shards(keys, self.shards)):
                arrays = {
                    name: array.to_numpy()
                    for name, array in read(f"{self.name}-{shard}").items()
                }
                found, entries = self._search(
                    arrays["directory"], arrays["keys"], keys[key_indices]
                )
                sums.view(row_dtype).put(
                    key_indices[found],
                    arrays["sums"].view(row_dtype).take(arrays["codes"][entries]),
                )
            return sums

        return lookup_sums

    @staticmethod
    def _slot_of(keys: np.ndarray, slot_count: int) -> np.ndarray:
        return ((keys >> 32) * np.uint64(slot_count) >> 32).view(np.int64)

    def _search(
        self, directory: np.ndarray, stored_keys: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return matching indices into ``keys`` and ``stored_keys``, using a vectorized binary search of each slot."""
        slots = self._slot_of(keys, len(directory) - 1)
        positions = directory[slots].astype(int)
        ends = directory[slots + 1]
        search_keys = keys.astype(stored_keys.dtype)
        for power in reversed(range(int((ends - positions).max()).bit_length())):
            probes = positions + (2**power - 1)
            positions += (
                (probes < ends) & (stored_keys.take(probes, mode="clip") < search_keys)
            ) * 2**power
        found = np.flatnonzero(positions < ends)
        found = found[stored_keys[positions[found]] == search_keys[found]]
        return found, positions[found]
