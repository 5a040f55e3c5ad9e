"""Session helpers: building a session and locating the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "orrery",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on.

    Adaptive execution coalesces small shuffle partitions and splits skewed join
    partitions at run time, which the rating jobs rely on for the heavily rated items.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The folder comes from ``spark.checkpoint.dir``. When the setting is absent the
    session must be local (one machine), and a fresh temporary folder is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if current is None:
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="orrery-ckpt-"))
        else:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    return configured or sc.getCheckpointDir()


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result must be identical across actions (for example a range
    partitioning whose bounds come from sampling) and survive lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Write ``df`` to a new folder of Parquet files under the checkpoint folder and read it back.

    Unlike a checkpoint this is compressed, reads only the columns that are asked for, and tells the optimizer how large
    the rows are. So a join with a small stored table is a broadcast, which moves none of the other side's rows.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
