"""Full build of validated marts and a run report from monthly files and the zone lookup."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.checks import Check, Tables
from flagfall.operators.suite import CheckResult, Outcome, SuiteResult, run_checks
from flagfall.plans.models.lineage import (
    INTERMEDIATE,
    MARTS,
    MODELS,
    RAW_TRIPS,
    STAGED_TRIPS,
    STAGING,
    ZONE_LOOKUP,
    Model,
    derive_models,
    shared_scans,
    upstream,
)
from flagfall.plans.models.marts import DIMENSION, FACT, Warehouse
from flagfall.plans.quality.trip_checks import trip_checks
from flagfall.sources.literal import create_literal_df
from flagfall.sources.lookup import read_zone_lookup
from flagfall.sources.monthly import FILE_MONTH, read_monthly_files
from flagfall.sources.stored import drop_metadata_columns
from flagfall.sources.views import publish_view

RUN_REPORT = "run_report"
CHECK_REPORT = "check_report"

_RUN_REPORT_SCHEMA = (
    "relation string, item string, column_name string, status string, row_count bigint"
)

log = logging.getLogger(__name__)


def run_build(
    spark: SparkSession,
    source_glob: str,
    zones_path: str,
    output_dir: str,
    checks: Sequence[Check] | None = None,
) -> Outcome:
    """Build and validate all models, skipping those downstream of a failed error-level check.

    `source_glob` matches the monthly files, `zones_path` is the CSV or Parquet zone lookup, and
    `output_dir` is the warehouse directory. Each model is registered as a session view, and the
    marts overwrite their tables. A skipped mart keeps the data from its last build. The report has
    one row per model and per check, and is written and returned even if the build fails.
    """
    checks = trip_checks() if checks is None else checks
    build = _Build(
        Warehouse(spark, output_dir),
        _read_sources(spark, source_glob, zones_path),
        checks,
    )
    build.check_sources()
    build.run_layer([*STAGING, *INTERMEDIATE])
    build.run_layer(MARTS)
    return build.finish()


def run_all_checks(
    warehouse: Warehouse,
    raw: DataFrame,
    lookup: DataFrame,
    checks: Sequence[Check] | None = None,
) -> Outcome:
    """Write both marts unconditionally, then run all checks and publish the report.

    Unlike a build, which stops at the first failing layer, this reports all source issues in one
    run. The marts may contain invalid data, so use a warehouse with no downstream consumers.
    """
    relations = derive_models(raw.drop(FILE_MONTH), lookup)
    relations[FACT] = warehouse.fact.replace(relations[FACT])
    relations[DIMENSION] = warehouse.dimension.replace(relations[DIMENSION])
    suite_result = _run_check_suite(
        warehouse, relations, trip_checks() if checks is None else checks
    )
    report = warehouse.publish_report(
        CHECK_REPORT, suite_result.report(warehouse.spark)
    )
    return Outcome(report, suite_result.failed)


def _run_check_suite(
    warehouse: Warehouse, relations: Tables, checks: Sequence[Check]
) -> SuiteResult:
    relations = {name: drop_metadata_columns(df) for name, df in relations.items()}
    has_staged_trip_checks = any(check.relation == STAGED_TRIPS for check in checks)
    scans = shared_scans(relations) if has_staged_trip_checks else []
    return run_checks(warehouse.spark, relations, checks, scans)


def _read_sources(spark: SparkSession, source_glob: str, zones_path: str) -> Tables:
    raw = read_monthly_files(spark, source_glob, with_name=True).drop(FILE_MONTH)
    return {RAW_TRIPS: raw, ZONE_LOOKUP: read_zone_lookup(spark, zones_path)}


class _Build:
    """State of a single build: the relations available so far and their check results."""

    def __init__(self, warehouse: Warehouse, sources: Tables, checks: Sequence[Check]):
        self._warehouse = warehouse
        self._marts = {FACT: warehouse.fact, DIMENSION: warehouse.dimension}
        self._relations = dict(sources)
        self._suite = checks
        self._results: dict[Check, CheckResult] = {}
        self._row_counts: dict[str, int] = {}

    def check_sources(self) -> None:
        suite_result = _run_check_suite(
            self._warehouse, self._relations, self._due(self._relations)
        )
        self._record(suite_result.results)

    def run_layer(self, layer: Sequence[Model]) -> None:
        """Build and validate a layer in one batch, then publish its unblocked models in order."""
        models = [model for model in layer if not self._is_blocked(model)]
        candidates = dict(self._relations)
        for model in models:
            df = model.derive(candidates)
            mart = self._marts.get(model.name)
            candidates[model.name] = mart.replace(df) if mart else df
        suite_result = _run_check_suite(
            self._warehouse, candidates, self._due(candidates)
        )

        for model in models:
            if self._is_blocked(model):
                continue
            self._relations[model.name] = candidates[model.name]
            df = publish_view(drop_metadata_columns(candidates[model.name]), model.name)
            row_count = suite_result.row_counts.get(model.name)
            self._row_counts[model.name] = (
                df.count() if row_count is None else row_count
            )
            ready_checks = self._due(self._relations)
            self._record(
                [
                    result
                    for result in suite_result.results
                    if result.check in ready_checks
                ]
            )

    def finish(self) -> Outcome:
        rows = []
        for name in MODELS:
            status = "built" if name in self._row_counts else "skipped"
            rows.append((name, "build", "", status, self._row_counts.get(name)))
        for check in self._suite:
            result = self._results.get(check)
            result_fields = (
                (result.status, result.failures) if result else ("skipped", None)
            )
            rows.append((*check.identity, *result_fields))
        report = create_literal_df(self._warehouse.spark, rows, _RUN_REPORT_SCHEMA)
        failed = any(result.failed for result in self._results.values())
        return Outcome(self._warehouse.publish_report(RUN_REPORT, report), failed)

    def _due(self, relations: Tables) -> list[Check]:
        """Return the pending checks whose input relations are all available."""
        pending = (check for check in self._suite if check not in self._results)
        return [check for check in pending if check.reads <= relations.keys()]

    def _is_blocked(self, model: Model) -> bool:
        ancestors = upstream(model.name)
        return any(
            r.failed and check.reads <= ancestors for check, r in self._results.items()
        )

    def _record(self, results: Sequence[CheckResult]) -> None:
        for result in results:
            self._results[result.check] = result
            if result.failures:
                log.log(
                    logging.ERROR if result.failed else logging.WARNING, "%s", result
                )
