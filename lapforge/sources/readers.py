"""Readers for the landed race calendar, lap records and weather samples.

Each reader applies a declared schema to whatever the landing zone holds:
required columns must exist (else the read fails before any job runs),
declared columns are cast to their declared types, DOUBLE NaN becomes NULL,
absent optional columns appear as typed NULL columns, and any other column
passes through. Parquet keeps its own types. CSV and JSON are read as text and
cast with ``try_cast``. There ``NaN`` is missing in every column but text, and any
other value that does not cast marks its row in a boolean ``_malformed`` column
rather than turning silently into NULL, so that it costs its session (see
``plans.enrich``), not the run.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lapforge import schemas

MALFORMED = "_malformed"
TEXT_FORMATS = ("csv", "json")


class MissingColumnsError(ValueError):
    """A landed source lacks columns the pipeline cannot work without."""


def table_path(folder: str, name: str) -> str:
    """Location of a landed table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _load(spark: SparkSession, path: str | Iterable[str], fmt: str, options: dict | None) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    elif fmt == "json":
        reader = reader.option("primitivesAsString", "true")
    if options:
        reader = reader.options(**options)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.load(paths)


def conform(
    df: DataFrame,
    schema: T.StructType,
    required: Iterable[str],
    *,
    text: bool = False,
    source: str = "source",
) -> DataFrame:
    """Apply a declared schema to a landed DataFrame.

    Raises MissingColumnsError when a required column is absent.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks required columns: {', '.join(missing)}")

    declared = {f.name: f.dataType for f in schema.fields}
    current = {f.name: f.dataType for f in df.schema.fields}
    bad_flags: list[str] = []
    out: list[str] = []
    for name in df.columns:
        dtype = declared.get(name)
        c = f"`{name}`"
        if dtype is None:
            out.append(c)
            continue
        ddl = dtype.simpleString()
        if text:
            raw = f"CAST({c} AS STRING)"
            if isinstance(dtype, T.StringType):
                typed = raw
            else:
                raw = f"nullif({raw}, 'NaN')"
                typed = f"try_cast({raw} AS {ddl})"
                bad_flags.append(f"coalesce({raw} IS NOT NULL AND {typed} IS NULL, false)")
        else:
            typed = c if current[name] == dtype else f"CAST({c} AS {ddl})"
        if isinstance(dtype, T.DoubleType):
            typed = f"nanvl({typed}, CAST(NULL AS DOUBLE))"
        out.append(f"{typed} AS {c}")
    for f in schema.fields:
        if f.name not in present:
            out.append(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`")
    if text:
        out.append(f"({' OR '.join(bad_flags) or 'false'}) AS {MALFORMED}")
    return df.selectExpr(*out)


def read_schedule(
    spark: SparkSession, path: str | Iterable[str], fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """The race calendar, one row per listed weekend, values as landed."""
    df = _load(spark, path, fmt, options)
    return conform(
        df, schemas.SCHEDULE_SCHEMA, schemas.SCHEDULE_REQUIRED, text=fmt in TEXT_FORMATS, source="schedule"
    )


def read_laps(
    spark: SparkSession, path: str | Iterable[str], fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Lap records as landed, durations kept as BIGINT nanoseconds, NaN as NULL."""
    df = _load(spark, path, fmt, options)
    return conform(df, schemas.LAP_SCHEMA, schemas.LAP_REQUIRED, text=fmt in TEXT_FORMATS, source="laps")


def read_weather(
    spark: SparkSession, path: str | Iterable[str], fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Weather samples; the five measures always exist, NULL when a source lacks them."""
    df = _load(spark, path, fmt, options)
    return conform(
        df, schemas.WEATHER_SCHEMA, schemas.WEATHER_REQUIRED, text=fmt in TEXT_FORMATS, source="weather"
    )


def read_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Schedule, laps and weather of a landing folder holding one Parquet table each."""
    return (
        read_schedule(spark, table_path(folder, "event_schedule")),
        read_laps(spark, table_path(folder, "lap_timing")),
        read_weather(spark, table_path(folder, "session_weather")),
    )
