"""Session helpers: UTC reporting, table loading and the shared work folder.

Every report in this library is stated in UTC (dates, hours, labels), so the
entry points pin the session time zone before building a plan.  Jobs that
write intermediate tables (warehouse loads, CSV exports, streaming state) put
them under the folder the cluster names in ``spark.checkpoint.dir``; that
folder is shared by all executors, so a lost executor never loses a written
step.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all dates and labels are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{root}/{name}.parquet``."""
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh private
    folder, which is then also registered as the checkpoint folder so that
    ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="fleetscope-")
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one run of a job, under the shared folder."""
    base = shared_folder(spark).rstrip("/")
    return f"{base}/fleetscope/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` once as a Parquet table in the shared folder
    and continue from the table.

    Unlike an eager ``checkpoint()``, which runs the plan once to count and
    again to save, the plan runs once; the table survives the loss of any
    executor, and later steps read it column-pruned.
    """
    spark = df.sparkSession
    path = run_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)
