"""Where jobs write their outputs and cut lineage.

Jobs write into the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach. When the session names none, the SQL warehouse
folder is used, and the checkpoint folder is set beneath it so that
``DataFrame.checkpoint()`` works too. Each run takes a fresh sub-folder, so a
job never overwrites or deletes anything it did not make in the same run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, taken from the session settings."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/sparklab-checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{shared_root(spark)}/sparklab-out/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    shared_root(spark)


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of what lies in ``folder``, in any store that Spark can reach; empty if there is no such folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []


def write_next_version(spark: SparkSession, folder: str, merged: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Maintain a table as numbered versions in ``folder``: pass the newest complete one to ``merged``
    (None on the first run), write its result as the next version and return that.

    Earlier versions stay as they are, so readers aren't disturbed and a run that
    stops half way leaves the newest complete version in force.
    """
    versions = [name for name in entries(spark, folder) if name.startswith("version-")]
    complete = [v for v in versions if "_SUCCESS" in entries(spark, f"{folder}/{v}")]
    number = int(versions[-1].removeprefix("version-")) + 1 if versions else 1
    path = f"{folder}/version-{number:09d}"
    merged(spark.read.parquet(f"{folder}/{complete[-1]}") if complete else None).write.parquet(path)
    return spark.read.parquet(path)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate result feeds several branches of a plan, so it
    is computed once and survives the loss of the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
