"""Data tests and threshold audits.

A data test returns its failure count (or its violating rows): NULL passes
``accepted_values`` and ``expression``; ``unique`` counts the non-NULL values
that occur more than once. Each table's not-null, accepted-values and
expression tests are evaluated in one aggregate pass; each unique test is a
grouped count, combined map-side before its shuffle.

An audit returns ``(check, value, threshold, passed)`` and fails only when
the value is strictly above its threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarekit import config

REPORT_COLUMNS = ("table_name", "column_name", "test", "failures")
AUDIT_COLUMNS = ("check", "value", "threshold", "passed")


@dataclass(frozen=True)
class DataTest:
    table: str
    column: str
    test: str  # not_null, unique, accepted_values or expression
    values: tuple = ()
    predicate: str | None = None  # SQL predicate for expression tests

    def violation(self) -> Column:
        col = F.col(self.column)
        if self.test == "not_null":
            return col.isNull()
        if self.test == "accepted_values":
            return col.isNotNull() & ~col.isin(*self.values)
        if self.test == "expression":
            return ~F.coalesce(F.expr(self.predicate), F.lit(True))
        raise ValueError(self.test)


def _declared_tests() -> tuple[DataTest, ...]:
    tests = []
    for table, cols in (
        ("stg_weigh_readings", ("event_id", "device_id", "site_id", "gross_weight_kg", "net_weight_kg")),
        ("fact_weighments", ("event_id", "device_sk", "material_sk", "site_sk", "net_weight_kg")),
        ("dim_device", ("device_sk", "device_id")),
        ("dim_material", ("material_sk", "material_code")),
        ("dim_site", ("site_sk", "site_id")),
        ("agg_throughput_5m", ("reading_count",)),
        ("agg_site_daily", ("total_net_weight_kg",)),
    ):
        tests += [DataTest(table, c, "not_null") for c in cols]
    for table, cols in (
        ("stg_weigh_readings", ("event_id",)),
        ("fact_weighments", ("event_id",)),
        ("dim_device", ("device_sk", "device_id")),
        ("dim_material", ("material_sk", "material_code")),
        ("dim_site", ("site_sk", "site_id")),
    ):
        tests += [DataTest(table, c, "unique") for c in cols]
    tests += [
        DataTest("stg_weigh_readings", "site_id", "accepted_values", config.KNOWN_SITES),
        DataTest("stg_weigh_readings", "device_status", "accepted_values", config.KNOWN_STATUSES),
        DataTest("stg_weigh_readings", "shift", "accepted_values", config.KNOWN_SHIFTS),
        DataTest("stg_weigh_readings", "gross_weight_kg", "expression",
                 predicate="gross_weight_kg >= tare_weight_kg"),
    ]
    return tuple(tests)


# The warehouse's declared tests: 18 not-null, 8 unique, 3 accepted-values
# and 1 expression test.
DECLARED_TESTS = _declared_tests()


def violations(rows: DataFrame, test: DataTest) -> DataFrame:
    """The rows (or, for unique, the repeated values) violating one test."""
    if test.test == "unique":
        col = F.col(test.column)
        return rows.where(col.isNotNull()).groupBy(col).count().where(F.col("count") > 1)
    return rows.where(test.violation())


def check_not_null(rows: DataFrame, column: str) -> DataFrame:
    return violations(rows, DataTest("", column, "not_null"))


def check_unique(rows: DataFrame, column: str) -> DataFrame:
    return violations(rows, DataTest("", column, "unique"))


def check_accepted_values(rows: DataFrame, column: str, values) -> DataFrame:
    return violations(rows, DataTest("", column, "accepted_values", tuple(values)))


def check_expression(rows: DataFrame, predicate: str) -> DataFrame:
    return violations(rows, DataTest("", "", "expression", predicate=predicate))


def check_accepted_range(rows: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows whose value lies outside ``[lo, hi]``; NULL passes."""
    col = F.col(column)
    return rows.where(col.isNotNull() & ~col.between(F.lit(lo), F.lit(hi)))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows with a non-NULL foreign key that has no parent row."""
    parents = parent.select(F.col(key).alias("_parent_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def run_tests(tables: dict[str, DataFrame], tests=DECLARED_TESTS) -> DataFrame:
    """Failure count of every test as one report; tables are keyed by name."""
    parts: list[DataFrame] = []
    for table, rows in tables.items():
        mine = [t for t in tests if t.table == table]
        row_tests = [t for t in mine if t.test != "unique"]
        if row_tests:
            counts = rows.agg(
                *[F.count_if(t.violation()).alias(f"_t{i}") for i, t in enumerate(row_tests)]
            )
            stacked = F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(t.table).alias("table_name"),
                            F.lit(t.column).alias("column_name"),
                            F.lit(t.test).alias("test"),
                            F.col(f"_t{i}").cast("long").alias("failures"),
                        )
                        for i, t in enumerate(row_tests)
                    ]
                )
            )
            parts.append(counts.select(stacked.alias("_r")).select("_r.*"))
        for t in (t for t in mine if t.test == "unique"):
            repeated = violations(rows, t).agg(F.count(F.lit(1)).cast("long").alias("failures"))
            parts.append(
                repeated.select(
                    F.lit(t.table).alias("table_name"),
                    F.lit(t.column).alias("column_name"),
                    F.lit(t.test).alias("test"),
                    "failures",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


def table_counts(**tables: DataFrame) -> DataFrame:
    """Row counts of several tables side by side (one row, one column per
    keyword), from a single aggregate over the tagged union of the tables."""
    tagged = None
    for name, rows in tables.items():
        part = rows.select(F.lit(name).alias("_table"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(*[F.count_if(F.col("_table") == name).alias(name) for name in tables])


def _audit(check: str, value: Column, threshold: float) -> list[Column]:
    v = value.cast("double")
    return [
        F.lit(check).alias("check"),
        v.alias("value"),
        F.lit(float(threshold)).alias("threshold"),
        (v <= F.lit(float(threshold))).alias("passed"),
    ]


def audit_reject_rate(bronze: DataFrame, rejects: DataFrame, max_rate: float = config.MAX_REJECT_RATE) -> DataFrame:
    """Rejects over all routed deliveries (before dedup); 0 when both empty."""
    ok = bronze.agg(F.count(F.lit(1)).alias("n")).withColumn("_side", F.lit("ok"))
    bad = rejects.agg(F.count(F.lit(1)).alias("n")).withColumn("_side", F.lit("bad"))
    totals = ok.unionByName(bad).agg(
        F.sum(F.when(F.col("_side") == "ok", F.col("n"))).alias("ok"),
        F.sum(F.when(F.col("_side") == "bad", F.col("n"))).alias("bad"),
    )
    rate = F.coalesce(F.try_divide(F.col("bad"), F.col("ok") + F.col("bad")), F.lit(0.0))
    return totals.select(*_audit("reject_rate", rate, max_rate))


def audit_reject_rate_of_routed(routed: DataFrame, max_rate: float = config.MAX_REJECT_RATE) -> DataFrame:
    """The reject-rate audit from routed deliveries (reason NULL when
    accepted) in a single aggregate pass."""
    counts = routed.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("reject_reason").isNotNull()).alias("bad")
    )
    rate = F.coalesce(F.try_divide(F.col("bad"), F.col("n")), F.lit(0.0))
    return counts.select(*_audit("reject_rate", rate, max_rate))


def audit_null_rate(silver: DataFrame, column: str = "event_id", max_rate: float = config.MAX_NULL_RATE) -> DataFrame:
    """Share of silver rows with a NULL id; 0 when silver is empty."""
    counts = silver.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(column).isNull()).alias("nulls"))
    rate = F.coalesce(F.try_divide(F.col("nulls"), F.col("n")), F.lit(0.0))
    return counts.select(*_audit("null_rate", rate, max_rate))


def audit_freshness(silver: DataFrame, now: Column, max_lag_s: float = config.MAX_FRESHNESS_LAG_S) -> DataFrame:
    """Seconds (millisecond fraction) from the newest arrival to ``now``;
    9999 only when silver is empty."""
    newest = silver.agg(F.max("ingest_ts").alias("newest"))
    lag = (F.unix_micros(now.cast("timestamp")) - F.unix_micros(F.col("newest"))) / F.lit(1_000_000.0)
    value = F.when(F.col("newest").isNull(), F.lit(config.EMPTY_FRESHNESS_LAG_S)).otherwise(
        F.round(lag, 3)
    )
    return newest.select(*_audit("freshness_lag_s", value, max_lag_s))


def audit_gold_gap(silver: DataFrame, fact: DataFrame, max_gap: float = config.MAX_GOLD_GAP) -> DataFrame:
    """Signed (silver - fact) / silver; 0 when silver is empty. Readings
    filtered out by staging count as missing."""
    s = silver.agg(F.count(F.lit(1)).alias("n")).withColumn("_side", F.lit("silver"))
    f = fact.agg(F.count(F.lit(1)).alias("n")).withColumn("_side", F.lit("fact"))
    both = s.unionByName(f).agg(
        F.sum(F.when(F.col("_side") == "silver", F.col("n"))).alias("silver"),
        F.sum(F.when(F.col("_side") == "fact", F.col("n"))).alias("fact"),
    )
    gap = F.coalesce(F.try_divide(F.col("silver") - F.col("fact"), F.col("silver")), F.lit(0.0))
    return both.select(*_audit("gold_gap", gap, max_gap))


def audit_report(bronze: DataFrame, rejects: DataFrame, silver: DataFrame, fact: DataFrame, now: Column) -> DataFrame:
    """The four audits, each computed on its own, as one report."""
    return (
        audit_reject_rate(bronze, rejects)
        .unionByName(audit_null_rate(silver))
        .unionByName(audit_freshness(silver, now))
        .unionByName(audit_gold_gap(silver, fact))
    )


class AuditFailed(RuntimeError):
    """Raised by :func:`raise_on_failed_audits` when any check fails."""


def raise_on_failed_audits(report: DataFrame) -> DataFrame:
    """Signal failure to the caller. The report holds four rows, so reading
    it on the driver is bounded."""
    failed = [r["check"] for r in report.where(~F.col("passed")).select("check").collect()]
    if failed:
        raise AuditFailed("failed audits: " + ", ".join(sorted(failed)))
    return report
