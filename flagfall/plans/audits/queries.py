"""Entry points that run the audits on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.plans.audits import amounts, feeds, outliers, reconciliation, repeats
from flagfall.plans.models import inputs
from flagfall.sources.dataset import REDELIVERIES, read_table


def source_to_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each monthly file's rows and revenue into kept and rejected, by reason."""
    return reconciliation.reconcile(inputs.read_staged_trips(spark, data_dir))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips excluded from the fact table, with reasons, and return the stored table."""
    rejected_df = reconciliation.rejected(inputs.read_staged_trips(spark, data_dir))
    return (
        inputs.create_scratch_warehouse(spark)
        .table("rejected_trips")
        .replace(rejected_df)
    )


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between trip totals and the sum of their charges, by vendor."""
    return amounts.total_gaps(inputs.read_staged_trips(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each negative total reverses a charge for the same ride."""
    return amounts.match_refunds(inputs.read_staged_trips(spark, data_dir))


def repeated_trip_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate trip ids by cause, to show whether deduplication loses data."""
    return repeats.repeat_causes(inputs.read_raw_trips(spark, data_dir))


def double_counted_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue overstated in a merged fact table because corrected totals get new trip ids."""
    deliveries = read_table(spark, data_dir, REDELIVERIES)
    return repeats.double_counted_rides(
        inputs.read_raw_trips(spark, data_dir), deliveries
    )


def redelivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late each vendor's records arrive, which determines when a month is final."""
    return feeds.delivery_lag(read_table(spark, data_dir, REDELIVERIES))


def file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far the pickups in each monthly file fall outside its month."""
    return feeds.file_coverage(inputs.read_raw_trips(spark, data_dir))


def vendor_volume_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's daily volume, flagging days with zero, low or high volume."""
    return feeds.vendor_volume(inputs.read_raw_trips(spark, data_dir))


def trip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact table trips with an implausibly high speed or an excessive fare for their route."""
    return outliers.outlying_trips(inputs.fact_without_zones(spark, data_dir))


def speed_clipping_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plausible speed range for each borough."""
    return outliers.speed_bounds(inputs.fact(spark, data_dir))
