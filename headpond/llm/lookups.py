"""Look up sums by key in sharded tables of any size.

Data is processed in blocks of named arrays. If every worker can memory-map the table, lookups are local. For
larger tables, each block's distinct keys are shuffled in compressed batches to the task that maps their shard, and
the results are shuffled back to the block in batches. Individual keys and texts never become Spark rows, and both
strategies return the same sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headpond.llm.arrays import (
    differs_from_previous,
    groups,
    downcast_unsigned,
    argsort_hashes,
)
from headpond.llm.mapped import as_row, publish_folder, partition_by_shard
from headpond.llm.tallies import (
    SumTable,
    PartialSums,
    merge_partial_sums,
    shuffle_rows,
    assign_shards,
    unpacked,
)
from headpond.session import stage_to_parquet

# Tables above this shard count (tens of gigabytes) are not memory-mapped in full on every worker.
MAX_MAPPED_SHARDS = 4096
BLOCKS_PER_TASK = 2

Block = dict[str, np.ndarray | pa.Array]
KeyExtractor = Callable[[Block], Iterable[np.ndarray]]
LookupHandler = Callable[[Block, Iterator[np.ndarray]], Any]


class BlockSource(NamedTuple):
    """A DataFrame ``rows`` and the ``read`` function that each task applies to its partition."""

    rows: DataFrame
    read: Callable[[Iterator[pa.RecordBatch]], Iterator[Any]]

    def looked_up(
        self,
        tables: Sequence[SumTable],
        extract_keys: KeyExtractor,
        handler: LookupHandler,
    ) -> BlockSource:
        """Return a source that applies ``handler`` to each block and its lookup results.

        ``extract_keys`` yields a block's keys for each table in turn, and ``handler`` receives the matching rows
        of sums in the same order. All tables must have the same number of shards.
        """
        rows, read = self
        if tables[0].shards > MAX_MAPPED_SHARDS:
            return _lookup_by_shuffle(self, tables, extract_keys, handler)

        def read_mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[Any]:
            readers = [table.reader() for table in tables]
            for block in read(batches):
                yield handler(
                    block,
                    (
                        lookup(keys)
                        for lookup, keys in zip(readers, extract_keys(block))
                    ),
                )

        for folder in {table.folder for table in tables}:
            publish_folder(rows.sparkSession, folder)
        return BlockSource(rows, read_mapped)


def _serialize_blocks(source: BlockSource) -> DataFrame:
    """Stage each block as one Parquet row, so that retried tasks see the same blocks with the same ids."""
    rows, read = source

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for row in map(as_row, read(batches)):
            with pa.ipc.new_stream(
                sink := pa.BufferOutputStream(), row.schema, options=options
            ) as writer:
                writer.write(row)
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    return stage_to_parquet(
        rows.mapInArrow(serialize, "block binary").withColumn(
            "block_no", F.monotonically_increasing_id()
        )
    )


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        for block_id, payload in zip(
            *batch.select(["block_no", "block"]).drop_null().columns
        ):
            row = pa.ipc.open_stream(payload.as_py()).read_next_batch()
            arrays = {name: row[name].values for name in row.schema.names}
            yield block_id.as_py(), {
                name: a if a.null_count else a.to_numpy() for name, a in arrays.items()
            }


def _deduplicate_keys(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys, sorted by shard and value for best compression, and each key's index into them."""
    order = argsort_hashes(keys)
    order = order[
        np.argsort(downcast_unsigned(assign_shards(keys[order], shards)), kind="stable")
    ]
    is_first = differs_from_previous(keys[order])
    inverse = np.empty(len(keys), int)
    inverse[order] = np.cumsum(is_first) - 1
    return keys[order[is_first]], inverse


def _lookup_by_shuffle(
    source: BlockSource,
    tables: Sequence[SumTable],
    extract_keys: KeyExtractor,
    handler: LookupHandler,
) -> BlockSource:
    staged = _serialize_blocks(source)
    shards = tables[0].shards
    max_sum_count = max(table.sum_count for table in tables)
    num_partitions = max(
        staged.sparkSession.sparkContext.defaultParallelism,
        staged.count() // BLOCKS_PER_TASK,
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[PartialSums]:
        for block_id, block in _deserialize_blocks(batches):
            for table_id, keys in zip(range(len(tables)), extract_keys(block)):
                keys, _ = _deduplicate_keys(keys, shards)
                routing_ids = np.full(len(keys), block_id, np.uint64), np.full(
                    len(keys), table_id, np.uint8
                )
                yield PartialSums(
                    [keys, *routing_ids, downcast_unsigned(np.arange(len(keys)))], []
                )

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[PartialSums]:
        readers = [table.reader() for table in tables]
        for (keys, block_ids, table_ids, positions), _ in merge_partial_sums(
            unpacked(batches)
        ):
            for table_id, request_idx in groups(table_ids):
                sums = [
                    downcast_unsigned(column)
                    for column in readers[table_id](keys[request_idx]).T
                ]
                sums += [np.zeros(len(request_idx), np.uint8)] * (
                    max_sum_count - len(sums)
                )
                yield PartialSums(
                    [
                        block_ids[request_idx],
                        table_ids[request_idx],
                        positions[request_idx],
                    ],
                    sums,
                )

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partition_ids = assign_shards(
                batch["block_no"].to_numpy().view(np.uint64), num_partitions
            )
            yield batch.append_column("shard", pa.array(partition_ids.view(np.int64)))

    def apply_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[Any]:
        batches = list(batches)
        responses = list(merge_partial_sums(unpacked(batches)))

        def gather_sums(block_id: int, block: Block) -> Iterator[np.ndarray]:
            for (table_id, table), keys in zip(enumerate(tables), extract_keys(block)):
                distinct_keys, inverse = _deduplicate_keys(keys, shards)
                sums = np.zeros((len(distinct_keys), table.sum_count), np.int64)
                for (block_ids, table_ids, positions), columns in responses:
                    matches = np.flatnonzero(
                        (block_ids == block_id) & (table_ids == table_id)
                    )
                    sums[positions[matches]] = np.stack(
                        [column[matches] for column in columns[: table.sum_count]],
                        axis=1,
                    )
                yield sums.take(inverse, axis=0)

        return (
            handler(block, gather_sums(block_id, block))
            for block_id, block in _deserialize_blocks(batches)
        )

    response_rows = shuffle_rows(
        partition_by_shard(shuffle_rows(staged, build_requests, shards), shards),
        serve_requests,
        num_partitions,
    )
    block_rows = staged.mapInArrow(
        assign_partitions, "block binary, block_no bigint, shard bigint"
    )
    return BlockSource(
        partition_by_shard(
            response_rows.unionByName(block_rows, allowMissingColumns=True),
            num_partitions,
        ),
        apply_responses,
    )
