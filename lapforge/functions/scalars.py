"""Column expressions used across the lap pipeline.

Every function maps Columns to a Column built from Spark's own functions, so
all of them stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapforge import lookups

NS_PER_SECOND = 1e9
INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_literal(value: object) -> str:
    """A Python constant as Spark SQL literal text."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"{value}L" if abs(value) >= 2**31 else str(value)
    if isinstance(value, float):
        return f"CAST({value!r} AS DOUBLE)"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def map_literal(mapping: Mapping[str, object]) -> Column:
    """A constant MAP column; Catalyst folds it once per query."""
    parts = ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in mapping.items())
    return F.expr(f"map({parts})")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values, NULL included, pass unchanged."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def ns_to_seconds(c: Column | str) -> Column:
    """Nanosecond duration to DOUBLE seconds, keeping fractions and NULL."""
    return _col(c).cast("double") / F.lit(NS_PER_SECOND)


def is_whole_int(c: Column | str) -> Column:
    """True when a DOUBLE is NULL or a whole number inside the INT range.

    NaN is treated as NULL, as the readers turn it into NULL.
    """
    c = nan_to_null(c)
    return c.isNull() | ((c == F.floor(c)) & (c >= F.lit(INT_MIN)) & (c <= F.lit(INT_MAX)))


def whole_to_int(c: Column | str) -> Column:
    """Whole-valued DOUBLE to INT; NaN, NULL and values outside the INT range give NULL."""
    return nan_to_null(c).try_cast("int")


def track_slug(event_name: Column | str) -> Column:
    """Track id for an unlisted event: lower case, drop ' grand prix', spaces to '_', trim '_'."""
    s = F.lower(_col(event_name))
    s = F.replace(s, F.lit(" grand prix"), F.lit(""))
    s = F.replace(s, F.lit(" "), F.lit("_"))
    return F.btrim(s, F.lit("_"))


def track_id(event_name: Column | str, names: Mapping[str, str] | None = None) -> Column:
    """Track id of an event: exact, case-sensitive lookup, otherwise the slug."""
    names = lookups.track_names() if names is None else names
    c = _col(event_name)
    return F.coalesce(F.try_element_at(map_literal(names), c), track_slug(c))


def compound_normalized(compound: Column | str, mapping: Mapping[str, str] | None = None) -> Column:
    """Normalised compound: exact lookup; NULL, empty and unlisted spellings are 'unknown'."""
    mapping = lookups.COMPOUNDS if mapping is None else mapping
    return F.coalesce(
        F.try_element_at(map_literal(mapping), _col(compound)), F.lit(lookups.UNKNOWN_COMPOUND)
    )


def fuel_estimate(
    stint_lap: Column | str,
    start_fuel: float = lookups.START_FUEL_KG,
    burn_per_lap: float = lookups.BURN_PER_LAP_KG,
    floor_kg: float = lookups.MIN_FUEL_KG,
) -> Column:
    """Linear fuel burn from the lap within the stint, floored; NULL gives the floor."""
    load = F.lit(float(start_fuel)) - _col(stint_lap).cast("double") * F.lit(float(burn_per_lap))
    return F.greatest(F.lit(float(floor_kg)), load)


def plausible_lap(lap_seconds: Column | str) -> Column:
    """Lap time strictly inside the plausible window; NULL is not plausible."""
    c = _col(lap_seconds)
    return F.coalesce(
        (c > F.lit(lookups.MIN_LAP_SECONDS)) & (c < F.lit(lookups.MAX_LAP_SECONDS)), F.lit(False)
    )
