"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import flagfall.plans.audits.queries
import flagfall.plans.learning.queries
import flagfall.plans.loading.queries
import flagfall.plans.models.queries
import flagfall.plans.network.queries
import flagfall.plans.profiles.queries
import flagfall.plans.quality.queries
import flagfall.plans.reports.queries
import flagfall.plans.warehouse.queries
import flagfall.streaming.queries
from flagfall.plans.audits import amounts, feeds, outliers, reconciliation, repeats
from flagfall.plans.learning import anomalies, demand, tariffs, trip_models
from flagfall.plans.network import zone_graph
from flagfall.plans.profiles import sketches, source
from flagfall.plans.reports import revenue, routes, traffic, zone_activity
from flagfall.plans.warehouse import samples

Job = Callable[..., DataFrame]

_QUERY_MODULES = (
    flagfall.plans.models.queries,
    flagfall.plans.quality.queries,
    flagfall.plans.warehouse.queries,
    flagfall.plans.profiles.queries,
    flagfall.plans.audits.queries,
    flagfall.plans.loading.queries,
    flagfall.plans.reports.queries,
    flagfall.plans.network.queries,
    flagfall.plans.learning.queries,
    flagfall.streaming.queries,
)


def _index_by_name(*jobs: Job) -> dict[str, Job]:
    return {job.__name__: job for job in jobs}


# Jobs that take a SparkSession and a dataset directory.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Jobs that take the monthly files as `raw` or `staged` trips, including `file_month`.
PROFILES = _index_by_name(
    source.grain,
    source.candidate_keys,
    source.categorical_codes,
    source.code_drift,
    source.null_structure,
    source.null_patterns,
    source.columns_by_file,
    source.ranges_and_anomalies,
    sketches.estimate_quantiles,
    sketches.heavy_routes,
    feeds.file_coverage,
    feeds.vendor_volume,
    repeats.repeat_causes,
    reconciliation.reconcile,
    reconciliation.rejected,
    amounts.total_gaps,
    amounts.match_refunds,
    samples.sample_fidelity,
    samples.sample_dirty_tail,
)

# Jobs that take the marts: `fact` and, in some cases, `zones`.
REPORTS = _index_by_name(
    revenue.daily_revenue,
    revenue.monthly_borough_totals,
    revenue.revenue_subtotals,
    revenue.tipping_profile,
    revenue.airport_traffic,
    routes.zone_pair_matrix,
    routes.top_routes,
    zone_activity.zone_scorecard,
    zone_activity.zone_daily_trend,
    zone_activity.zone_hourly_net_flow,
    traffic.hour_of_week_profile,
    traffic.trips_in_progress,
    outliers.outlying_trips,
    outliers.speed_bounds,
    zone_graph.flow_rank,
    zone_graph.travel_times,
    zone_graph.service_areas,
    tariffs.vendor_tariffs,
    trip_models.predict_durations,
    trip_models.estimate_tips,
    trip_models.impute_cash_payments,
    demand.forecast_week,
    demand.cluster_rhythms,
    anomalies.score_anomalies,
)


def summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
