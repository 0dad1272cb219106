"""Session settings, the shared working folder, and ways to cut lineage that survive lost executors."""

from __future__ import annotations

import functools
import gc
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Broadcast on measured sizes only: estimates are far too low for exploded or nested columns.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # One link run compiles more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams remember every id that they have seen, which is more than a heap should hold.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """A session with the recommended settings. The jobs give the same results on any other session."""
    builder = SparkSession.builder.appName("headpond").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    with _folder_lock:
        if context.getCheckpointDir() is None:
            folder = spark.conf.get("spark.checkpoint.dir", None)
            if not folder and not context.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="headpond-"))
        return context.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """The folder that the caller asked for, or else a new one in the shared folder."""
    return out_dir or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"


def task_count(spark: SparkSession) -> int:
    """How many tasks a shuffle is meant to feed."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint, for results that several steps read."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_to_parquet(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once into a Parquet table in the shared folder, for their own session or for ``reader``.

    Loops use this: a checkpoint keeps its plan's size estimate, which a self-join squares on every pass.
    """
    spark = rows.sparkSession
    path = f"{get_shared_dir(spark)}/stage-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return (reader or spark).read.schema(rows.schema).parquet(path)


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Let Spark's cleaner drop the shuffle files and checkpoints of frames that are no longer referenced.

    It learns of them only when the driver collects its garbage, which an idle heap may put off for half an hour.
    """
    gc.collect()
    # Py4J tells the JVM of dropped objects from a thread of its own, which looks once a second.
    time.sleep(1.5)
    spark._jvm.System.gc()


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit independent Spark actions together and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [step.result() for step in running]


def computed_once(method: Callable[[Any], Any]) -> property:
    """A cached property that steps running :func:`in_parallel` can share: one computes it, the others wait."""
    name = f"_{method.__name__}"

    @functools.wraps(method)
    def cached(self):
        with vars(self).setdefault(f"{name}_lock", threading.Lock()):
            if name not in vars(self):
                vars(self)[name] = method(self)
            return vars(self)[name]

    return property(cached)
