"""Spark session setup and the shared directory for intermediate results."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default, this type has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up ``materialize`` checkpoints once they are unreferenced, since jobs run for months.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording Python call sites would double the time it takes to plan each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep streaming state off-heap so it can grow beyond executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of active ``with_defaults`` blocks per session and config key.
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


def build_session(
    app_name: str = "marketlens", settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The launcher sets the master and resources."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without the setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder shared by the cluster."
            )
        shared_dir = tempfile.mkdtemp(prefix="marketlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique output path for one run under the shared directory."""
    return f"{get_shared_dir(spark)}/marketlens/{label}-{uuid.uuid4().hex}"


def new_table_name(label: str) -> str:
    """Return a unique table name for the session catalog."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def side_by_side(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so small ones do not block each other, and return their results.

    The actions inherit the caller's job group. If one fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def with_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply any ``settings`` the user has not set, for the duration of the block.

    A streaming query started inside the block keeps them for its lifetime. When blocks overlap, such as
    across threads, a setting keeps its first value until the last block using it exits.
    """
    with _defaults_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        acquired_keys = [
            key
            for key in settings
            if key in unset_keys or _default_ref_counts[spark, key]
        ]
        _default_ref_counts.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _defaults_lock:
            for key in acquired_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)
