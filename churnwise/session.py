"""Session helpers: the shared work folder and bounded small-table collection."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and written intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. When that is unset (a
    local session), a folder under the session's warehouse is used and set as
    the checkpoint folder, so ``DataFrame.checkpoint`` works as well.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_churnwise"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([shared_dir(spark), *parts])


class TooManyRows(RuntimeError):
    """A table expected to be small exceeded its row bound."""


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a table that must be small, failing loudly when it is not.

    Used for aggregates whose size is set by a key's cardinality (peer means,
    monthly series, per-bucket counts), never for row-level data.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooManyRows(f"{what}: more than {max_rows} rows")
    return rows


def small_frame(spark: SparkSession, rows: list, schema) -> DataFrame:
    """A local relation built from collected rows, cheap to broadcast."""
    return spark.createDataFrame(rows, schema)


def share_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once per session.

    Workers can then import it wherever they were started.
    """
    context = spark.sparkContext
    if not any(name.startswith("churnwise-") for name in context._python_includes):
        package = os.path.dirname(os.path.abspath(__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="package-"), f"churnwise-{os.getpid()}.zip")
        with zipfile.ZipFile(target, "w") as archive:
            for folder, _, names in os.walk(package):
                for name in names:
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        archive.write(path, os.path.relpath(path, os.path.dirname(package)))
        context.addPyFile(target)
