"""Session helpers: UTC time zone, sensible defaults and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "churnscope",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with AQE on, the UI off and UTC as the session zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Streaming state (distinct users per feature and day, totals per user) grows
        # with the data; RocksDB keeps it on local disk with incremental checkpoints
        # instead of in executor memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Render and parse zone-less values in UTC, as every report here is defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, registered for checkpoints.

    On a cluster the setting must be given (it has to be a shared file system). In local
    mode, when nothing is set, a fresh folder is made and registered. The returned path
    is the configured folder itself, not the per-application sub-folder Spark creates
    inside it, so job outputs placed below it are found again after a restart.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not base and current:
        base = current.rstrip("/").rsplit("/", 1)[0]
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        base = tempfile.mkdtemp(prefix="churnscope-checkpoints-")
    if not current:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, for job outputs and lineage cuts."""
    return "/".join([checkpoint_dir(spark), "churnscope", *parts])


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    Used where one intermediate result feeds several branches of a plan: it is
    computed once, and a lost executor re-reads it instead of recomputing its lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet into a new folder below the shared checkpoint folder and
    read from there: computed once, and read again by whatever loses an executor. Spark knows
    the size of such a table, so it can send a small one to the rows that it is joined with."""
    path = work_dir(df.sparkSession, "stored", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
