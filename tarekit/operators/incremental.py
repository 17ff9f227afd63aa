"""Incremental loads: high-water marks, keyed merges and touched-group refresh.

A refresh selects the staged rows newer than the target's high-water mark,
then merges them by key. Rollups never fold a delta into a stored total:
every group that receives a new row is recomputed from all of its staged rows
and replaces the stored row, so late readings are counted exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarekit.functions.times import ntz_literal
from tarekit.operators import rollups
from tarekit.operators.facts import fact_weighments


def high_water_mark(target: DataFrame, column: str = "silver_ts"):
    """Greatest ``column`` loaded so far, or None for an empty target (which
    then loads everything). One scalar comes back to the driver."""
    return target.agg(F.max(column)).first()[0]


def rows_since(source: DataFrame, since, column: str = "silver_ts") -> DataFrame:
    """Rows strictly newer than ``since``; everything when ``since`` is None.
    The mark is a literal, so the filter reaches the scan. A wall-clock column
    is compared as such, whatever the driver's own time zone."""
    if since is None:
        return source
    wall_clock = dict(source.dtypes)[column] == "timestamp_ntz"
    return source.where(F.col(column) > (ntz_literal(since) if wall_clock else F.lit(since)))


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_by_key(target: DataFrame, delta: DataFrame, keys: Sequence[str],
                 replaced: DataFrame | None = None) -> DataFrame:
    """Drop target rows whose key occurs in ``replaced`` (by default
    ``delta``), then insert ``delta``. Keys match null-safely; ``delta`` must
    hold one row per key."""
    d_keys = (delta if replaced is None else replaced).select(*keys)
    kept = target.join(d_keys, _null_safe_on(target, d_keys, keys), "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def touched_rows(staged: DataFrame, new_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All staged rows of the groups that hold at least one new row."""
    groups = new_rows.select(*keys).distinct()
    return staged.join(groups, _null_safe_on(staged, groups, keys), "left_semi")


def refresh_fact(
    fact: DataFrame, staged: DataFrame, since, loaded_at: Column,
    dim_device: DataFrame, dim_material: DataFrame, dim_site: DataFrame,
) -> DataFrame:
    """Fact after folding in the staged rows newer than ``since``."""
    delta = fact_weighments(rows_since(staged, since), dim_device, dim_material, dim_site, loaded_at)
    return merge_by_key(fact, delta, ["event_id"])


def _refresh_rollup(
    target: DataFrame, staged: DataFrame, changed: DataFrame, refreshed_at: Column,
    with_keys: Callable[[DataFrame], DataFrame], measures: Callable[[DataFrame], DataFrame],
    keys: Sequence[str], columns: Sequence[str],
) -> DataFrame:
    keyed = with_keys(staged)
    groups = with_keys(changed).select(*keys).distinct()
    recomputed = measures(touched_rows(keyed, groups, keys)).withColumn("refreshed_at", refreshed_at)
    return merge_by_key(target, recomputed.select(*columns), keys, groups)


def refresh_throughput_5m(agg: DataFrame, staged: DataFrame, since, refreshed_at: Column,
                          changed: DataFrame | None = None) -> DataFrame:
    """Five-minute rollup after recomputing every window with changed rows: by
    default the staged rows newer than ``since``. Rows that left staging may be
    among ``changed``; a window without any staged row goes."""
    return _refresh_rollup(
        agg, staged, rows_since(staged, since) if changed is None else changed, refreshed_at,
        rollups.throughput_group_keys, rollups.throughput_measures,
        ["site_id", "window_start"], rollups.THROUGHPUT_COLUMNS,
    )


def refresh_site_daily(agg: DataFrame, staged: DataFrame, since, refreshed_at: Column,
                       changed: DataFrame | None = None) -> DataFrame:
    """Daily rollup after recomputing every site-day with changed rows, chosen
    as in :func:`refresh_throughput_5m`; distinct counts stay exact because
    groups are recomputed, never summed."""
    return _refresh_rollup(
        agg, staged, rows_since(staged, since) if changed is None else changed, refreshed_at,
        rollups.daily_group_keys, rollups.daily_measures,
        ["site_id", "event_date"], rollups.DAILY_COLUMNS,
    )
