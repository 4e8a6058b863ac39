"""Session helpers: a tuned local/cluster session and the shared folder for durable state."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on.  AQE re-plans joins at runtime and splits skewed
# partitions (one publisher can hold a large share of all snapshots); UTC keeps periods
# and day buckets stable; the UI is a server and stays off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Shuffle sizes are compressed bytes, and HTML compresses several-fold; a smaller floor
    # keeps the CPU-heavy page parse spread over all cores when the data is small.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Remove reliable checkpoint files once the DataFrames that use them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app: str = "ratewire",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a folder, and return it.

    Uses ``spark.checkpoint.dir`` (or a folder already set on the context).  Only a local
    session with neither gets a fresh folder of its own; a cluster without a shared
    folder is an error, since a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratewire-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint and continue from it.

    Used where one intermediate feeds several branches of a plan: Spark's column pruning
    gives each branch a different projection, so without this the shared part (the HTML
    parse above all) would run once per branch.  The checkpoint keeps the partitioning, so
    later per-page steps still need no shuffle.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
