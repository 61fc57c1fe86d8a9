"""Spark session setup and shared storage for intermediate job results."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.sources.paths import SharedPath

SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every Column costs more than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job's generated classes exceed the default cache size of 100, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tables are partitioned by day, and by default Spark starts a task per partition to list
    # files or gather statistics.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.hive.gatherFastStats": "false",
    # Per-file overhead dominates small writes to many daily partitions, so avoid coalescing tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.ui.enabled": "false",
}

# Session config key for the workspace root, relative to the shared folder.
_WORKSPACES = "spark.pricewright.workspaces"


def get_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("pricewright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="pricewright-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        folder = temp_dir.name
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{get_shared_folder(spark)}/{spark.conf.get(_WORKSPACES, 'pricewright')}/{uuid.uuid4().hex}"


@contextmanager
def temporary_workspaces(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all workspaces that the session created inside the block.

    Lazy results depend on their intermediate tables, so write or collect them before exiting.
    """
    previous_root = spark.conf.get(_WORKSPACES, "pricewright")
    temp_root = f"{previous_root}/{uuid.uuid4().hex}"
    spark.conf.set(_WORKSPACES, temp_root)
    try:
        yield
    finally:
        spark.conf.set(_WORKSPACES, previous_root)
        SharedPath(spark, f"{get_shared_folder(spark)}/{temp_root}").remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, preserving its partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result is computed once, survives executor loss, has no lineage to its source tables,
    and provides accurate size statistics for Spark to choose join strategies.
    """
    return Scratch(df.sparkSession).keep(df)


class Scratch:
    """Context manager that stores a job's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_workspace_path(spark)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error: object) -> None:
        SharedPath(self._spark, self._folder).remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for the lifetime of the ``with`` block. See `materialize`."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_and_measure(
        self, df: DataFrame, **metric_exprs: str
    ) -> tuple[DataFrame, dict]:
        """Materialize ``df`` with `keep` and compute the given SQL aggregates in the same pass."""
        observation = Observation()
        aggregates = (expr(sql).alias(name) for name, sql in metric_exprs.items())
        return self.keep(df.observe(observation, *aggregates)), observation.get


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as a job report, without launching tasks."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark steps in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
