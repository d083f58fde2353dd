"""Data dictionary for the codes used in trip records and the zone lookup."""

from datetime import date

UNKNOWN = "Unknown"

# Documented vendor ids. These are kept as codes and not mapped to labels.
VENDORS = (1, 2, 6, 7)

# Documented payment types and rate codes, with their labels.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
RATE_CODES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
CARD, CASH = 1, 2
STANDARD_RATE = 1

# Undocumented payment type sent by feeds that omit the optional columns.
PAYMENT_NOT_REPORTED = 0

PASSENGER_COUNTS = range(1, 10)
FLAGS = ("Y", "N")

# Accepted values for staged zones.
BOROUGHS = (
    "Manhattan",
    "Brooklyn",
    "Queens",
    "Bronx",
    "Staten Island",
    "EWR",
    "Unknown",
)
SERVICE_ZONES = ("Yellow Zone", "Boro Zone", "Airports", "EWR", "Unknown")
AIRPORT_SERVICE_ZONES = ("Airports", "EWR")

# The lookup's null placeholders, and its sentinel ids for "unidentified" and "outside the city".
ZONE_PLACEHOLDERS = ("N/A", "Unknown")
NON_ZONE_IDS = (264, 265)

# No trip records were collected before this date.
EARLIEST_RECORD_DATE = date(2009, 1, 1)

# Date range covered by the current download, with inclusive and exclusive end dates.
COVERAGE_START = date(2026, 1, 1)
COVERAGE_END = date(2026, 5, 31)
COVERAGE_END_EXCLUSIVE = date(2026, 6, 1)

# Outlier thresholds. The fact table keeps trips above them; outlier-sensitive analyses do not.
MAX_PLAUSIBLE_MPH = 100
MAX_ORDINARY_MINUTES = 180
