"""Column-level functions of the lap pipeline."""

from lapforge.functions.scalars import (
    compound_normalized,
    fuel_estimate,
    is_whole_int,
    map_literal,
    nan_to_null,
    ns_to_seconds,
    plausible_lap,
    track_id,
    track_slug,
    whole_to_int,
)

__all__ = [
    "compound_normalized",
    "fuel_estimate",
    "is_whole_int",
    "map_literal",
    "nan_to_null",
    "ns_to_seconds",
    "plausible_lap",
    "track_id",
    "track_slug",
    "whole_to_int",
]
