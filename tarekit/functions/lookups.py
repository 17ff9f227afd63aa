"""Lookups and derived attributes, built as JVM-side CASE expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarekit import config


def _case(col: Column, mapping: Mapping, default=None) -> Column:
    expr = None
    for key, val in mapping.items():
        expr = (F.when(col == F.lit(key), F.lit(val)) if expr is None
                else expr.when(col == F.lit(key), F.lit(val)))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def device_capacity(device_id: Column, capacities: Mapping[int, int] = config.CAPACITY_BY_MODEL) -> Column:
    """Rated capacity from the third dash-separated token of the device id,
    read as an integer with surrounding spaces ignored; 0 when unknown."""
    token = F.trim(F.split_part(device_id, F.lit("-"), F.lit(3)))
    number = F.when(token.rlike(r"^[+-]?[0-9]+$"), token.try_cast("int"))
    return F.coalesce(_case(number, capacities), F.lit(0)).cast("int")


def calibration_state(status: Column, states: Mapping[str, str] = config.CALIBRATION_STATES) -> Column:
    """Calibration state for a device status; NULL for other statuses."""
    return _case(status, states)


def material_category(code: Column, categories: Mapping[str, str] = config.MATERIAL_CATEGORIES) -> Column:
    """Category of a material code, exact match; anything else is Unknown."""
    return _case(code, categories, config.UNKNOWN_CATEGORY)


def site_name(site_id: Column, sites: Mapping[str, tuple[str, str]] = config.SITE_ATTRIBUTES) -> Column:
    """Site name, falling back to the id itself."""
    return F.coalesce(_case(site_id, {k: v[0] for k, v in sites.items()}), site_id)


def site_region(site_id: Column, sites: Mapping[str, tuple[str, str]] = config.SITE_ATTRIBUTES) -> Column:
    """Site region, falling back to Unknown."""
    return _case(site_id, {k: v[1] for k, v in sites.items()}, config.UNKNOWN_REGION)


def hash_key(col: Column) -> Column:
    """Deterministic surrogate key: lowercase hex MD5 of the UTF-8 text."""
    return F.md5(col.cast("string"))


def version_id(key: Column, updated_at: Column) -> Column:
    """Id of a history version: MD5 of ``<key>|<updated_at to microseconds>``."""
    return F.md5(F.concat(key, F.lit("|"), F.date_format(updated_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")))
