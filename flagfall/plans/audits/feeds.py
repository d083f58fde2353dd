"""Audits of the raw feeds: file coverage, daily volume and delivery lag."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.logic import first_matching_rule
from flagfall.functions.wallclock import month_start, seconds_between, within_dates
from flagfall.operators.quantiles import exact_quantiles
from flagfall.operators.timelines import fill_dates
from flagfall.plans.models.dictionary import COVERAGE_END, COVERAGE_START
from flagfall.plans.models.rules import RAW_RULES
from flagfall.sources.monthly import FILE_MONTH

_BASELINE_DAYS = 7


def file_coverage(raw: DataFrame) -> DataFrame:
    """Count trips by file and pickup month, with how many months late or early they were filed."""

    def to_month_index(name: str) -> Column:
        return F.year(name) * 12 + F.month(name)

    months_late = to_month_index(FILE_MONTH) - to_month_index("pickup_month")
    return (
        raw.withColumn("pickup_month", month_start(F.col(RAW_RULES.pickup)))
        .groupBy(FILE_MONTH, "pickup_month")
        .agg(
            months_late.alias("months_late"),
            F.count("*").alias("trips"),
            F.min(RAW_RULES.pickup).alias("first_pickup"),
            F.max(RAW_RULES.pickup).alias("last_pickup"),
        )
    )


def vendor_volume(
    raw: DataFrame, first: date = COVERAGE_START, last: date = COVERAGE_END
) -> DataFrame:
    """Compare each vendor's record count on every date in the range with its prior 7-day median.

    `status` is 'unknown' if that baseline is null or zero, else 'silent', 'low', 'high' or 'normal'.
    """
    raw = raw.filter(F.col(RAW_RULES.vendor).isNotNull())
    per_day = (
        raw.filter(within_dates(F.col(RAW_RULES.pickup), first, last))
        .groupBy(
            RAW_RULES.vendor, F.col(RAW_RULES.pickup).cast("date").alias("pickup_date")
        )
        .agg(F.count("*").alias("records"))
    )
    series = fill_dates(
        per_day, raw.select(RAW_RULES.vendor).distinct(), "pickup_date", first, last
    )

    window = Window.partitionBy(RAW_RULES.vendor).orderBy("pickup_date")
    prior_counts = F.sort_array(
        F.collect_list("records").over(window.rowsBetween(-_BASELINE_DAYS, -1))
    )
    records = F.col("records")
    baseline = F.col("usual_records")
    status_rules = {
        "unknown": baseline.isNull() | (baseline == 0),
        "silent": records == 0,
        "low": records * 2 < baseline,
        "high": records > baseline * 2,
    }
    return series.withColumn(
        "usual_records",
        F.when(
            F.size(prior_counts) == _BASELINE_DAYS, prior_counts[_BASELINE_DAYS // 2]
        ),
    ).withColumn("status", first_matching_rule(status_rules, default="normal"))


def delivery_lag(deliveries: DataFrame) -> DataFrame:
    """Summarize hours from dropoff to receipt by vendor, for distinct deliveries with both times."""
    lag_hours = seconds_between(F.col(RAW_RULES.dropoff), F.col("received_at")) / 3600
    delays = deliveries.select(
        "delivery_id", RAW_RULES.vendor, lag_hours.alias("hours")
    )
    return exact_quantiles(
        delays.filter(F.isnotnull("hours")).distinct(),
        [RAW_RULES.vendor],
        {
            "median_hours": ("hours", 0.5),
            "p90_hours": ("hours", 0.9),
            "p99_hours": ("hours", 0.99),
        },
        aggregates={"deliveries": F.count("*"), "longest_hours": F.max("hours")},
    )
