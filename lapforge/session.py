"""Spark session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that change results or plans; a session made elsewhere should match.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
}


def build_session(master: str | None = None, app_name: str = "lapforge", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises when the setting is absent: work that must survive lost executors
    cannot fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/lapforge/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, fallback: str | None = None) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Used for small reductions that a report reads in several branches: Spark
    does not reuse the shuffles of a DataFrame read twice in one plan, so
    without this every branch would recompute the lap table underneath. ``fallback``
    names the shared folder to use when the session has none.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        try:
            root = checkpoint_root(df.sparkSession)
        except RuntimeError:
            if fallback is None:
                raise
            root = fallback
        sc.setCheckpointDir(f"{root}/lapforge/rdd")
    return df.checkpoint(eager=True)


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written once to a new folder below ``folder``, for small tables that several steps use.

    Joins know the size of a stored table from its files, so a small one is broadcast and
    the laps it meets are not shuffled.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
