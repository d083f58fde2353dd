"""The 47 data quality checks on the trip source and its seven models.

Key violations are errors. Known source data issues are only warnings, and optional columns that
are entirely null in some feeds are not checked.
"""

from collections.abc import Sequence

from flagfall.operators.checks import (
    AcceptedValues,
    Check,
    ExpectedColumns,
    NotNull,
    Relationship,
    RuleCheck,
    Severity,
    Unique,
)
from flagfall.plans.models.dictionary import BOROUGHS, SERVICE_ZONES, VENDORS
from flagfall.plans.models.lineage import (
    ENRICHED_TRIPS,
    TRIPS_WITH_METRICS,
    PLAUSIBLE_TRIPS,
    RAW_TRIPS,
    STAGED_TRIPS,
    STAGED_ZONES,
)
from flagfall.plans.models.marts import (
    DIMENSION,
    DIMENSION_COLUMNS,
    FACT,
    FACT_COLUMNS,
    ROUTE_KEY,
    ZONE_ATTRIBUTES,
)
from flagfall.plans.models.rules import STAGED_RULES
from flagfall.sources.layouts import RAW_COLUMNS

TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
_BOROUGH_COLUMNS = ("pickup_borough", "dropoff_borough")


def trip_checks(source_columns: Sequence[str] = RAW_COLUMNS) -> list[Check]:
    """Return all checks in lineage order, from the source to the marts."""
    return [
        ExpectedColumns(RAW_TRIPS, source_columns),
        *_primary_key_checks(STAGED_TRIPS, "trip_id"),
        *_not_null_checks(STAGED_TRIPS, "vendor_id", *TIME_COLUMNS, *ROUTE_KEY),
        AcceptedValues(STAGED_TRIPS, "vendor_id", VENDORS, severity=Severity.WARN),
        *_location_foreign_key_checks(STAGED_TRIPS, STAGED_ZONES),
        RuleCheck(
            STAGED_TRIPS, "plausible", STAGED_RULES.impossible(), severity=Severity.WARN
        ),
        *_primary_key_checks(STAGED_ZONES, "location_id"),
        *_not_null_checks(STAGED_ZONES, *ZONE_ATTRIBUTES),
        AcceptedValues(STAGED_ZONES, "borough", BOROUGHS),
        AcceptedValues(STAGED_ZONES, "service_zone", SERVICE_ZONES),
        *_primary_key_checks(PLAUSIBLE_TRIPS, "trip_id"),
        *_not_null_checks(PLAUSIBLE_TRIPS, *TIME_COLUMNS),
        RuleCheck(PLAUSIBLE_TRIPS, "plausible", STAGED_RULES.implausible()),
        *_primary_key_checks(ENRICHED_TRIPS, "trip_id"),
        *_not_null_checks(
            ENRICHED_TRIPS, *_BOROUGH_COLUMNS, "pickup_zone_name", "dropoff_zone_name"
        ),
        *(
            AcceptedValues(ENRICHED_TRIPS, column, BOROUGHS)
            for column in _BOROUGH_COLUMNS
        ),
        *_primary_key_checks(TRIPS_WITH_METRICS, "trip_id"),
        *_not_null_checks(
            TRIPS_WITH_METRICS, "trip_duration_minutes", "average_speed_mph"
        ),
        *_primary_key_checks(FACT, "trip_id"),
        *_not_null_checks(FACT, *ROUTE_KEY),
        *_location_foreign_key_checks(FACT, DIMENSION),
        ExpectedColumns(FACT, FACT_COLUMNS),
        *_primary_key_checks(DIMENSION, "location_id"),
        ExpectedColumns(DIMENSION, DIMENSION_COLUMNS),
    ]


def _primary_key_checks(relation: str, column: str) -> list[Check]:
    return [Unique(relation, column), NotNull(relation, column)]


def _not_null_checks(relation: str, *columns: str) -> list[Check]:
    return [NotNull(relation, column) for column in columns]


def _location_foreign_key_checks(relation: str, zone_relation: str) -> list[Check]:
    return [
        Relationship(relation, column, zone_relation, "location_id")
        for column in ROUTE_KEY
    ]
