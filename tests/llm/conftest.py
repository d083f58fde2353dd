import pytest


@pytest.fixture
def small_batches(configure, many_partitions):
    """Split small inputs across several tasks and Arrow batches to simulate a large dataset."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    configure("spark.sql.shuffle.partitions", "4")
