"""Circuit details for each lap: pit-lane time loss and track length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapforge import lookups
from lapforge.functions import map_literal

CIRCUITS_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("pit_loss_time", T.LongType()),
        T.StructField("track_length_km", T.DoubleType()),
    ]
)

# A custom circuit list larger than this is joined without a broadcast.
BROADCAST_MAX_ROWS = 100_000


def circuits_frame(spark: SparkSession, rows: list[tuple[str, int, float]] | None = None) -> DataFrame:
    """The circuits dimension: every listed track, raced or not."""
    rows = lookups.circuit_rows() if rows is None else rows
    return spark.createDataFrame([(t, int(p), float(km)) for t, p, km in rows], CIRCUITS_SCHEMA)


def attach_circuits(
    laps: DataFrame,
    circuits: DataFrame | None = None,
    track_col: str = "track_id",
    default_pit_loss: int = lookups.DEFAULT_PIT_LOSS,
    default_length_km: float = lookups.DEFAULT_TRACK_LENGTH_KM,
) -> DataFrame:
    """Add ``pit_loss_time`` and ``track_length_km``; unlisted tracks take the defaults.

    The built-in list is a constant map expression, so no join runs at all. A
    caller's circuit table is broadcast only after its row count is checked.
    """
    pit_default = F.lit(int(default_pit_loss)).cast("long")
    len_default = F.lit(float(default_length_km))
    if circuits is None:
        pit = {t: int(p) for t, p, _ in lookups.circuit_rows()}
        length = {t: float(km) for t, _, km in lookups.circuit_rows()}
        tid = F.col(track_col)
        return laps.withColumns(
            {
                "pit_loss_time": F.coalesce(
                    F.try_element_at(map_literal(pit), tid).cast("long"), pit_default
                ),
                "track_length_km": F.coalesce(F.try_element_at(map_literal(length), tid), len_default),
            }
        )
    dim = circuits.select(
        F.col("track_id").alias("_ct"),
        F.col("pit_loss_time").cast("long").alias("_cp"),
        F.col("track_length_km").cast("double").alias("_cl"),
    ).dropDuplicates(["_ct"])
    if dim.count() <= BROADCAST_MAX_ROWS:
        dim = F.broadcast(dim)
    joined = laps.join(dim, laps[track_col] == dim["_ct"], "left")
    return joined.withColumns(
        {
            "pit_loss_time": F.coalesce(F.col("_cp"), pit_default),
            "track_length_km": F.coalesce(F.col("_cl"), len_default),
        }
    ).drop("_ct", "_cp", "_cl")
