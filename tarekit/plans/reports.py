"""Operational reports computed from the landed topic and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarekit.operators import reports
from tarekit.plans import layers
from tarekit.sources.landing import read_registry


def reject_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected deliveries per arrival day and reason, distinct devices."""
    return reports.reject_reason_counts(layers.rejected_readings(spark, source_dir))


def duplicate_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries, distinct readings, repeats and widest repeat gap per device."""
    return reports.duplicate_delivery_report(layers.accepted_readings(spark, source_dir))


def quality_flag_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality outcomes of silver readings per site."""
    return reports.quality_flag_summary(layers.silver(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late readings per site and day with the worst lag."""
    return reports.late_arrival_report(layers.silver(spark, source_dir))


def gross_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver readings with gross weight outside 1 to 15,000 kg."""
    return reports.gross_range_violations(layers.silver(spark, source_dir))


def weight_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-range and over-capacity weighments per device."""
    return reports.weight_anomalies(layers.silver(spark, source_dir))


def shift_consistency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged readings whose shift disagrees with their UTC hour, per device."""
    return reports.shift_consistency_report(layers.staged(spark, source_dir))


def silent_registered_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered scales that delivered no staged reading."""
    return reports.silent_registered_devices(read_registry(spark, source_dir), layers.staged(spark, source_dir))


def orphan_device_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged readings from devices missing in the registry."""
    registry = read_registry(spark, source_dir)
    return reports.orphan_device_readings(layers.staged(spark, source_dir), registry)


def registry_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unregistered reporting ids that are case or blank variants of a
    registered scale, with the registered id and their staged readings."""
    return reports.registry_drift_report(layers.staged(spark, source_dir), read_registry(spark, source_dir))


def accepted_values_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unexpected site, status and shift codes reaching staging."""
    return reports.accepted_values_report(layers.staged(spark, source_dir))


def replay_readings_as_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver readings serialised back into keyed JSON messages."""
    return reports.encode_messages(layers.silver(spark, source_dir))


def device_utilisation_by_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings and tonnage per device and shift against the rated capacity."""
    return reports.device_utilisation_by_shift(layers.silver(spark, source_dir), read_registry(spark, source_dir))


def device_fault_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintenance log of fault episodes and recoveries."""
    return reports.device_fault_episodes(layers.staged(spark, source_dir))
