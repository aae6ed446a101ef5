"""Spark session configuration, checkpointing and broadcast helpers."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from daybook.config import (
    LOG_BYTES_PER_PARTITION,
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    get_setting,
)

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SETTINGS_LOCK = threading.Lock()
_SETTING_REF_COUNTS: WeakKeyDictionary[SparkSession, Counter] = WeakKeyDictionary()


def build_session(
    app_name: str = "daybook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to spark-submit."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # One job can generate more classes than Spark's default codegen cache size of 100.
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Recording the Python call site of every column expression slows down plan building.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Contexts may overlap across threads. Settings are reference-counted and kept until the last
    context exits, because unsetting one between a write's planning and execution can fail the write.
    """
    with _SETTINGS_LOCK:
        ref_counts = _SETTING_REF_COUNTS.setdefault(spark, Counter())
        acquired = [
            name
            for name in settings
            if ref_counts[name] or spark.conf.get(name, None) is None
        ]
        for name in acquired:
            if not ref_counts[name]:
                spark.conf.set(name, settings[name])
        ref_counts.update(acquired)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            ref_counts.subtract(acquired)
            for name in acquired:
                if not ref_counts[name]:
                    spark.conf.unset(name)


def scaled_settings(
    spark: SparkSession, log_bytes: int
) -> AbstractContextManager[None]:
    """Return a context whose default settings scale task count, not task size, with the log.

    Broadcast thresholds are kept low, because the driver holds dozens of broadcasts during
    concurrent table updates, and 1 MB of stored keys can grow to 50 MB as a hash table.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": "32MB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB",
        "spark.sql.autoBroadcastJoinThreshold": "256KB",
        MAX_BROADCAST_ROWS: "100000",
    }
    n_partitions = log_bytes // get_setting(spark, LOG_BYTES_PER_PARTITION)
    if n_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            n_partitions
        )
    return default_settings(spark, settings)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in a thread pool and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/daybook-{uuid.uuid4().hex}"
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so they survive executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def are_few(rows: DataFrame) -> bool:
    """Check the row count and estimated size against the broadcast limits. Runs a Spark job."""
    spark = rows.sparkSession
    n_rows, n_bytes = rows.agg(
        F.count("*"), F.sum(sum(map(_estimate_field_bytes, rows.schema)))
    ).first()
    within_byte_limit = (n_bytes or 0) <= get_setting(spark, MAX_BROADCAST_BYTES)
    return within_byte_limit and n_rows <= get_setting(spark, MAX_BROADCAST_ROWS)


def has_fixed_width(field: StructField) -> bool:
    return field.dataType.typeName() not in (
        "string",
        "binary",
        "array",
        "map",
        "struct",
    )


def _estimate_field_bytes(field: StructField) -> Column:
    size = F.lit(8).cast("long")
    if not has_fixed_width(field):
        size += F.zeroifnull(F.octet_length(F.col(f"`{field.name}`").cast("string")))
    return size


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and add a broadcast hint if they are within the broadcast limits.

    Otherwise hint a sort-merge join, in which adaptive query execution splits skewed partitions.
    """
    rows = checkpointed(rows)
    return F.broadcast(rows) if are_few(rows) else rows.hint("merge")
