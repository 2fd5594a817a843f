"""Session helpers: where jobs keep their tables and how a local session is built.

Jobs that store tables (silver and gold layers, stream sinks, landed JSON) need a
folder that every executor can reach.  On a cluster that is the shared folder the
cluster names in ``spark.checkpoint.dir``; the warehouse can also be pinned with
``cinelake.warehouse``.  A session that names neither gets a fresh scratch folder
only when it runs in local mode, as in tests; a cluster session without a shared
folder is refused rather than writing to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "cinelake.warehouse"
# Spark's setting for the files of different partitions that a task may have open at once.
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Spark's settings for the bytes that a task reads, and for those that each further file counts besides its own.
READ_SPLIT_CONFS = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a scratch one in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="cinelake-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs create their table stores."""
    pinned = spark.conf.get(WAREHOUSE_CONF, None)
    if pinned:
        return pinned.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/cinelake"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, for one job's tables and stream progress."""
    return f"{warehouse_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def unsorted_writes(spark: SparkSession, files: int = 1) -> AbstractContextManager[None]:
    """Tasks write rows as they come; otherwise each sorts all its rows by partition first.

    A task that meets more than ``files`` partitions after all sorts the rest of its rows.
    """
    return _with_settings(spark, {OPEN_FILES_CONF: str(files)})


def whole_file_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Each task reads one file from its start to its end, so that it can write one file for it."""
    return _with_settings(spark, dict.fromkeys(READ_SPLIT_CONFS, str(1 << 40)))


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume.

    UTC session time, adaptive execution with skew handling, and RocksDB for
    streaming state, which keeps the large de-duplication state of the rating
    streams off the JVM heap.  Cluster sessions should set the same.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("cinelake")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
