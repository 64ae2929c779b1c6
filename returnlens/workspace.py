"""Shared checkpoint directory for intermediate results, so that they survive executor loss."""

import logging
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]

logger = logging.getLogger(__name__)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, setting it on the SparkContext if needed.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="returnlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    resolved_dir = (
        output_dir.rstrip("/") if output_dir else make_unique_path(spark, job_name)
    )
    logger.info("Writing %s output to %s", job_name, resolved_dir)
    return resolved_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and ordering."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def keep(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory as Parquet, which is compact and cheap to read repeatedly."""
    return _write(rows, make_unique_path(rows.sparkSession, "rows"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``keep`` that writes to a new temporary directory, which is deleted on exit."""
    scratch_dir = make_unique_path(spark, "scratch")
    table_ids = count()
    try:
        yield lambda rows: _write(rows, f"{scratch_dir}/{next(table_ids)}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write(rows: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup.during(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class _ShuffleCleanup:
    """Frees shuffle files after a table write. They are never read again, but Spark would retain them until GC."""

    def __init__(self) -> None:
        self._writers = Counter()
        self._lock = threading.Lock()

    def __reduce__(self) -> tuple:
        # Classes that write tables are also serialized to executors, and a lock cannot be pickled.
        return type(self), ()

    @contextmanager
    def during(self, spark: SparkSession) -> Iterator[None]:
        """Enable eager shuffle cleanup within the block. The last concurrent writer to exit restores the setting."""
        with self._lock:
            owns_setting = (
                spark in self._writers
                or spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
            )
            if owns_setting:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
                self._writers[spark] += 1
        try:
            yield
        finally:
            if owns_setting:
                with self._lock:
                    self._writers -= Counter([spark])
                    if spark not in self._writers:
                        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, False)


_shuffle_cleanup = _ShuffleCleanup()
