"""Structured Streaming ingest of landed lap records."""

from lapforge.streaming.lap_stream import lap_stream, read_race_summary, start_lap_ingest

__all__ = ["lap_stream", "read_race_summary", "start_lap_ingest"]
