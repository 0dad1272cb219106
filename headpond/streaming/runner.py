"""Run a streaming query over all available input and write its output tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from headpond.session import run_in_parallel, materialize, resolve_output_dir
from headpond.sources.sinks import read_parquet, write_parquet


class StreamingJobStore:
    """Checkpoint and output tables of a streaming job. Rerunning in the same directory resumes from the checkpoint.

    Each micro-batch writes its own ``batch=N`` partition of every table. On restart, Spark replays the
    unfinished batch with the same batch id and overwrites that partition, so no row is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None, job: str):
        self.spark = spark
        self.path = f"{resolve_output_dir(spark, out_dir)}/{job}"

    def drain(
        self,
        stream: DataFrame,
        tables: Callable[[DataFrame], Mapping[str, DataFrame]],
        mode: str = "append",
    ) -> None:
        """Process all available input, then stop. ``tables`` maps a micro-batch to the rows to append to each table."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            outputs = tables(materialize(batch_df))
            writes = (
                partial(write_parquet, df, f"{self.path}/{name}/batch={batch_id}")
                for name, df in outputs.items()
            )
            run_in_parallel(batch_df.sparkSession, *writes)

        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(write_batch)
            .trigger(availableNow=True)
        )
        writer.option(
            "checkpointLocation", f"{self.path}/checkpoint"
        ).start().awaitTermination()

    def read(self, table: str, schema: str) -> DataFrame:
        """Read the columns in ``schema`` from a table. The result is empty if no data has arrived yet."""
        return read_parquet(self.spark, f"{self.path}/{table}", schema).select(
            *StructType.fromDDL(schema).names
        )
