"""Data quality checks for the orders dataset, including foreign keys between two large tables."""

from flagfall.operators.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Severity,
    Unique,
)

ORDER_TABLES = ("orders", "lineitem", "customer")

ORDER_CHECKS = (
    Unique("orders", "o_orderkey"),
    NotNull("orders", "o_custkey"),
    AcceptedValues("orders", "o_orderstatus", ("F", "O"), severity=Severity.WARN),
    Relationship("orders", "o_custkey", "customer", "c_custkey"),
    Relationship(
        "orders", "o_orderkey", "lineitem", "l_orderkey", severity=Severity.WARN
    ),
    Unique("lineitem", "l_orderkey", severity=Severity.WARN),
    NotNull("lineitem", "l_shipdate"),
    AcceptedValues("lineitem", "l_returnflag", ("A", "N", "R")),
    Relationship("lineitem", "l_orderkey", "orders", "o_orderkey"),
)
