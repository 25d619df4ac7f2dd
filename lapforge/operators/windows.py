"""Per-driver window operators: lap within stint, safety-car flag, outlier flag.

All three follow the lap order of a driver's session: lap number ascending with
missing numbers last, then the record id. They run on collapsed records (see
``copies``): each record carries the number of identical rows it stands for,
and the windows count those rows as the expanded table would.

* Stint lap: the copies of a record occupy consecutive positions, so the first
  position is the running row count up to and including the record, minus its
  own copies, plus one.
* Outlier: the driver's median is an exact weighted percentile, and the row
  count is the sum of copies.
* Safety car: the frame of a copy is two rows either side of it. A copy sees
  its own value in every slot that falls inside its record's run, and the last
  two rows before the run (``_l1``, ``_l2``) or the first two after it
  (``_r1``, ``_r2``) elsewhere, which depend only on the neighbouring records
  and their copy counts. Missing neighbours come out NULL, which voids the
  frame exactly like a NULL lap time does.

Windows are partitioned by session and driver, never by session alone: an
event with an open entry list spreads over as many tasks as it has drivers.
Rows without a driver take no part in any window; each is its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapforge import lookups
from lapforge.operators.copies import COPIES, COPY_INDEX
from lapforge.schemas import SESSION_KEY

VALUE = "_secs"
STINT_FIRST = "_stint_first"
DRIVER_ROWS = "_driver_rows"
DRIVER_MEDIAN = "_driver_median"
NEIGHBOURS = ("_l2", "_l1", "_r1", "_r2")
WINDOW_COLUMNS = (STINT_FIRST, DRIVER_ROWS, DRIVER_MEDIAN, *NEIGHBOURS)
SALT = "_salt"


def lap_order() -> list[Column]:
    return [F.col("LapNumber").asc_nulls_last(), F.col("lap_seq").asc()]


def _q(name: str) -> str:
    return f"`{name}`"


# A (session, driver) sequence longer than this many rows is split into
# chunks; each chunk spans this many consecutive record ids at one lap number.
HOT_SEQUENCE_ROWS = 2_000_000
CHUNK_SPAN = 1 << 16

OUT_COLUMNS = (DRIVER_ROWS, DRIVER_MEDIAN, "_l2", "_l1", "_r1", "_r2", STINT_FIRST)


def driver_windows(
    records: DataFrame,
    value: str = VALUE,
    weight: str = COPIES,
    *,
    hot_rows: int | None = HOT_SEQUENCE_ROWS,
    chunk_span: int = CHUNK_SPAN,
) -> DataFrame:
    """Add stint position, driver statistics and neighbour values to collapsed records.

    ``records`` needs the session key, Driver, Stint, LapNumber (INT), lap_seq,
    the lap time in seconds under ``value`` and the copy count under ``weight``.

    Sequences of up to ``hot_rows`` rows run as one window group each. Longer
    ones (a driver code shared by many cars, say) are cut into bounded chunks
    and stitched back exactly (see ``chunked_windows``), so no group is ever
    gathered on one task. The hot sequences are found by a partial count; there
    can be at most (all rows / ``hot_rows``) of them, which bounds the
    broadcast list. ``hot_rows=None`` turns the split off.
    """
    if hot_rows is None:
        return whole_sequence_windows(records, value, weight)
    key = [*SESSION_KEY, "Driver"]
    hot = (
        records.where(F.col("Driver").isNotNull())
        .groupBy(*key)
        .agg(F.sum(weight).alias("_rows"))
        .where(F.col("_rows") > F.lit(int(hot_rows)))
        .select(*key)
    )
    regular = records.join(hot, key, "left_anti")
    long_runs = records.join(hot, key, "left_semi")
    return whole_sequence_windows(regular, value, weight).unionByName(
        chunked_windows(long_runs, value, weight, chunk_span)
    )


def whole_sequence_windows(records: DataFrame, value: str = VALUE, weight: str = COPIES) -> DataFrame:
    """The lap windows with one window group per (session, driver).

    Rows without a driver get NULL window columns; each forms its own window
    group (keyed by its record id), so untracked cars never pile up in one
    group or task however many there are.
    """
    v, w = _q(value), _q(weight)
    key = ", ".join(SESSION_KEY)
    order = "LapNumber ASC NULLS LAST, lap_seq ASC"
    by_driver = f"PARTITION BY {key}, Driver, {SALT} ORDER BY {order}"
    whole = f"({by_driver} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    by_stint = (
        f"(PARTITION BY {key}, Driver, {SALT}, Stint ORDER BY {order} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    salt = "CASE WHEN Driver IS NULL THEN lap_seq ELSE CAST(0 AS BIGINT) END"
    with_salt = records.selectExpr("*", f"{salt} AS {SALT}")
    windowed = with_salt.selectExpr(
        "*",
        f"CASE WHEN Driver IS NOT NULL THEN sum({w}) OVER {whole} END AS {DRIVER_ROWS}",
        f"CASE WHEN Driver IS NOT NULL THEN percentile({v}, 0.5, {w}) OVER {whole} END AS {DRIVER_MEDIAN}",
        f"CASE WHEN Driver IS NOT NULL THEN CASE WHEN lag({w}, 1) OVER ({by_driver}) >= 2 "
        f"THEN lag({v}, 1) OVER ({by_driver}) ELSE lag({v}, 2) OVER ({by_driver}) END END AS _l2",
        f"CASE WHEN Driver IS NOT NULL THEN lag({v}, 1) OVER ({by_driver}) END AS _l1",
        f"CASE WHEN Driver IS NOT NULL THEN lead({v}, 1) OVER ({by_driver}) END AS _r1",
        f"CASE WHEN Driver IS NOT NULL THEN CASE WHEN lead({w}, 1) OVER ({by_driver}) >= 2 "
        f"THEN lead({v}, 1) OVER ({by_driver}) ELSE lead({v}, 2) OVER ({by_driver}) END END AS _r2",
    )
    return windowed.selectExpr(
        "*",
        f"CASE WHEN Driver IS NOT NULL AND Stint IS NOT NULL "
        f"THEN sum({w}) OVER {by_stint} - {w} + 1 END AS {STINT_FIRST}",
    ).drop(SALT)


CHUNK_KEYS = ("_cn", "_cl", "_cs")


def with_chunk_keys(records: DataFrame, chunk_span: int = CHUNK_SPAN) -> DataFrame:
    """Chunk of each record within its lap-ordered sequence: missing lap number
    last, then lap number, then its block of ``chunk_span`` record ids."""
    return records.selectExpr(
        "*",
        "LapNumber IS NULL AS _cn",
        "coalesce(LapNumber, 0) AS _cl",
        f"floor(lap_seq / {int(chunk_span)}) AS _cs",
    )


def chunked_windows(
    records: DataFrame, value: str = VALUE, weight: str = COPIES, chunk_span: int = CHUNK_SPAN
) -> DataFrame:
    """The lap windows of driver sequences too long for one group, computed exactly.

    Lap order is (lap number, nulls last; record id), so cutting a sequence
    into chunks of one lap number and ``chunk_span`` consecutive record ids
    keeps each chunk a contiguous piece of that order with at most
    ``chunk_span`` records. Windows run inside chunks; a small table of one
    row per chunk carries each chunk's row offset and the two rows on either
    side of it (two chunks back or ahead when a neighbour holds one row), and
    the driver median comes from a partially aggregated weighted percentile.
    """
    v, w = _q(value), _q(weight)
    group = [*SESSION_KEY, "Driver"]
    g = ", ".join(group)
    chunk = ["_cn", "_cl", "_cs"]
    c = ", ".join(chunk)
    order = "LapNumber ASC NULLS LAST, lap_seq ASC"
    in_chunk = f"PARTITION BY {g}, {c} ORDER BY {order}"
    upto = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

    keyed = with_chunk_keys(records, chunk_span)
    local = keyed.selectExpr(
        "*",
        f"sum({w}) OVER ({in_chunk} {upto}) AS _cum",
        f"row_number() OVER ({in_chunk}) AS _rn",
        f"count(1) OVER (PARTITION BY {g}, {c}) AS _cnt",
        f"lag({v}, 1) OVER ({in_chunk}) AS _pv1",
        f"lag({w}, 1) OVER ({in_chunk}) AS _pw1",
        f"lag({v}, 2) OVER ({in_chunk}) AS _pv2",
        f"lead({v}, 1) OVER ({in_chunk}) AS _nv1",
        f"lead({w}, 1) OVER ({in_chunk}) AS _nw1",
        f"lead({v}, 2) OVER ({in_chunk}) AS _nv2",
    ).selectExpr(
        "*", f"sum({w}) OVER (PARTITION BY {g}, {c}, Stint ORDER BY {order} {upto}) AS _scum"
    )

    per_chunk = local.groupBy(*group, *chunk).agg(
        F.sum(weight).alias("_n"),
        F.expr(f"max(CASE WHEN _rn = 1 THEN {v} END)").alias("_f1v"),
        F.expr(f"max(CASE WHEN _rn = 1 THEN {w} END)").alias("_f1w"),
        F.expr(f"max(CASE WHEN _rn = 2 THEN {v} END)").alias("_f2v"),
        F.expr(f"max(CASE WHEN _rn = _cnt THEN {v} END)").alias("_e1v"),
        F.expr(f"max(CASE WHEN _rn = _cnt THEN {w} END)").alias("_e1w"),
        F.expr(f"max(CASE WHEN _rn = _cnt - 1 THEN {v} END)").alias("_e2v"),
    )
    across = f"PARTITION BY {g} ORDER BY {c}"
    first2 = "CASE WHEN _f1w >= 2 THEN _f1v ELSE _f2v END"
    last2 = "CASE WHEN _e1w >= 2 THEN _e1v ELSE _e2v END"
    chunks = per_chunk.selectExpr(
        *group,
        *chunk,
        f"coalesce(sum(_n) OVER ({across} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _off",
        f"sum(_n) OVER (PARTITION BY {g}) AS {DRIVER_ROWS}",
        f"lag(_e1v, 1) OVER ({across}) AS _hl1",
        f"CASE WHEN lag(_n, 1) OVER ({across}) >= 2 THEN lag({last2}, 1) OVER ({across}) "
        f"ELSE lag(_e1v, 2) OVER ({across}) END AS _hl2",
        f"lead(_f1v, 1) OVER ({across}) AS _hr1",
        f"CASE WHEN lead(_n, 1) OVER ({across}) >= 2 THEN lead({first2}, 1) OVER ({across}) "
        f"ELSE lead(_f1v, 2) OVER ({across}) END AS _hr2",
    )
    stints = (
        local.where(F.col("Stint").isNotNull())
        .groupBy(*group, "Stint", *chunk)
        .agg(F.sum(weight).alias("_sn"))
        .selectExpr(
            *group,
            "Stint",
            *chunk,
            f"coalesce(sum(_sn) OVER (PARTITION BY {g}, Stint ORDER BY {c} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _soff",
        )
    )
    medians = records.groupBy(*group).agg(
        F.expr(f"percentile({v}, 0.5, {w})").alias(DRIVER_MEDIAN)
    )
    joined = (
        local.join(chunks, [*group, *chunk])
        .join(stints, [*group, "Stint", *chunk], "left")
        .join(medians, group)
    )
    return joined.selectExpr(
        *[f"`{col}`" for col in records.columns],
        DRIVER_ROWS,
        DRIVER_MEDIAN,
        f"CASE WHEN _rn > 1 THEN (CASE WHEN _pw1 >= 2 THEN _pv1 WHEN _rn > 2 THEN _pv2 ELSE _hl1 END) "
        "ELSE _hl2 END AS _l2",
        "CASE WHEN _rn > 1 THEN _pv1 ELSE _hl1 END AS _l1",
        "CASE WHEN _rn < _cnt THEN _nv1 ELSE _hr1 END AS _r1",
        "CASE WHEN _rn < _cnt THEN (CASE WHEN _nw1 >= 2 THEN _nv1 WHEN _rn < _cnt - 1 THEN _nv2 "
        "ELSE _hr1 END) ELSE _hr2 END AS _r2",
        f"CASE WHEN Stint IS NOT NULL THEN _soff + _scum - {w} + 1 END AS {STINT_FIRST}",
    )


def stint_lap(index: str = COPY_INDEX) -> Column:
    """Lap within the stint of one copy; NULL when Driver or Stint is NULL."""
    return (F.col(STINT_FIRST) + F.col(index)).cast("long")


def outlier_flag(
    value: str = VALUE,
    factor: float = lookups.OUTLIER_FACTOR,
    min_rows: int = lookups.MIN_LAPS_FOR_FLAGS,
) -> Column:
    """Lap slower than ``factor`` times the driver's session median; never NULL."""
    return F.expr(
        f"coalesce({DRIVER_ROWS} >= {int(min_rows)} AND {_q(value)} > {DRIVER_MEDIAN} * "
        f"CAST({float(factor)!r} AS DOUBLE), false)"
    )


def safety_car_flag(
    value: str = VALUE,
    weight: str = COPIES,
    index: str = COPY_INDEX,
    factor: float = lookups.SAFETY_CAR_FACTOR,
) -> Column:
    """Lap slower than ``factor`` times the median of its centred five-row frame; never NULL.

    Frame slots two and one before the copy hold its own value when the copy
    has that many copies before it in its run, else the values before the
    run; the slots after it likewise.
    """
    v, j, w = _q(value), _q(index), _q(weight)
    left = f"least({j}, 2)"
    right = f"least({w} - {j} - 1, 2)"
    a = f"CASE WHEN {left} >= 2 THEN {v} WHEN {left} = 1 THEN _l1 ELSE _l2 END"
    b = f"CASE WHEN {left} >= 1 THEN {v} ELSE _l1 END"
    d = f"CASE WHEN {right} >= 1 THEN {v} ELSE _r1 END"
    e = f"CASE WHEN {right} >= 2 THEN {v} WHEN {right} = 1 THEN _r1 ELSE _r2 END"
    frame = [a, b, v, d, e]
    complete = " AND ".join(f"({x}) IS NOT NULL" for x in frame)
    median5 = f"element_at(sort_array(array({', '.join(frame)})), 3)"
    return F.expr(
        f"coalesce(Driver IS NOT NULL AND {complete} AND {v} > {median5} * "
        f"CAST({float(factor)!r} AS DOUBLE), false)"
    )
