"""Publishing the lap table as Parquet and as session-catalog tables."""

from lapforge.sinks.releases import publish_run, published_run, run_folder
from lapforge.sinks.store import (
    MissingTableError,
    create_race_summary_view,
    read_laps_parquet,
    read_laps_table,
    replace_laps_table,
    write_circuits_table,
    write_laps_parquet,
)

__all__ = [
    "MissingTableError",
    "create_race_summary_view",
    "publish_run",
    "published_run",
    "read_laps_parquet",
    "read_laps_table",
    "replace_laps_table",
    "run_folder",
    "write_circuits_table",
    "write_laps_parquet",
]
