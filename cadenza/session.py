"""Session helpers: a local session for the command line and tests, and the
shared checkpoint folder used to cut long lineages."""

from __future__ import annotations

import tempfile
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "cadenza") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A local session without one gets a fresh scratch folder; a cluster session
    without one is an error, because a machine-local folder would not survive
    the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cadenza-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for lineage cuts")


def results_dir(spark: SparkSession, data_dir: str) -> str:
    """The folder for lasting results on a data folder, beside the session's own folder
    for checkpoints, so that later sessions find it too."""
    own = checkpoint_dir(spark).rstrip("/")
    source = data_dir.rstrip("/")
    return f"{own.rsplit('/', 1)[0]}/results/{source.rsplit('/', 1)[-1]}-{zlib.crc32(source.encode()):08x}"


def stored(df: DataFrame) -> DataFrame:
    """As `durable`, written as a parquet table: for wide tables of which later steps
    read a few columns each."""
    folder = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def durable(df: DataFrame) -> DataFrame:
    """Write `df` to the checkpoint folder and continue from the written copy.

    Used for tables that many later steps reuse (the cleaned, scaled catalog):
    it cuts the lineage, so a lost executor re-reads the written copy instead
    of recomputing the cleaning from the raw export.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
