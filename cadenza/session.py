"""Session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and partition counts from
# runtime sizes, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "cadenza", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``. Where that is unset, a folder below the warehouse
    (``spark.sql.warehouse.dir``) serves, because every executor can reach the warehouse.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_intermediate"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *parts])


def run_folder(spark: SparkSession) -> str:
    """The folder of this application's intermediate tables.

    It belongs to the running Spark application: created on first use, named after the
    application, and deleted when the application ends.
    """
    path = scratch_path(spark, f"run-{spark.sparkContext.applicationId}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        files.mkdirs(folder)
        files.deleteOnExit(folder)
    return path


_SHIPPED: set[int] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Jobs that run Python on executors (pandas batch functions) refer to this package's code. On a
    cluster the package may be installed on every node; otherwise it is zipped and added to the
    context, which distributes it with the tasks.
    """
    import importlib.util
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg_dir = Path(importlib.util.find_spec("cadenza").origin).parent
    archive = Path(tempfile.mkdtemp(prefix="cadenza-lib-")) / "cadenza.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in pkg_dir.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, Path("cadenza") / path.relative_to(pkg_dir))
    sc.addPyFile(str(archive))
    _SHIPPED.add(id(sc))


_WRITTEN: list[str] = []


@contextmanager
def noted_tables(paths: list[str]) -> Iterator[None]:
    """Add to ``paths`` the tables that ``materialize`` writes within the block."""
    first = len(_WRITTEN)
    try:
        yield
    finally:
        paths += _WRITTEN[first:]


def release(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables that ``materialize`` has written in this run; ``paths`` is empty afterwards.

    Whatever was computed from them must be stored by then. Spark deletes shuffle files once the
    JVM has collected the plans that made them, so a collection is asked for.
    """
    while paths:
        path = paths.pop()
        if path in _WRITTEN:
            _WRITTEN.remove(path)
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    spark._jvm.System.gc()


def materialize(df, name: str = "stage", compression: str = "snappy"):
    """Write ``df`` once as Parquet in the run's folder and read it back.

    Cuts the lineage like ``checkpoint()``, but the plan runs exactly once, the stored table is
    columnar, and Spark sees its real size when planning joins on it. Use it for intermediate
    results that are read several times. The table lasts as long as the application, or until it is
    given to ``release``.
    """
    import uuid

    spark = df.sparkSession
    path = f"{run_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    _WRITTEN.append(path)
    return spark.read.schema(df.schema).parquet(path)
