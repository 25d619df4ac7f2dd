"""Readers for the landed calendar, lap and weather tables."""

from lapforge.sources.readers import (
    MALFORMED,
    MissingColumnsError,
    conform,
    read_inputs,
    read_laps,
    read_schedule,
    read_weather,
    table_path,
)
from lapforge.sources.session_folders import lacking_folders, read_session_folders

__all__ = [
    "MALFORMED",
    "MissingColumnsError",
    "conform",
    "lacking_folders",
    "read_inputs",
    "read_laps",
    "read_schedule",
    "read_session_folders",
    "read_weather",
    "table_path",
]
