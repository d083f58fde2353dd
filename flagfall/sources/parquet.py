"""Parquet writer options."""

from pyspark.sql import DataFrame

_ROW_GROUP_BYTES = 8 * 2**20


def parquet_options(df: DataFrame) -> dict[str, str]:
    """Return writer options that disable min/max statistics for string columns.

    String columns hold unsorted hashes and labels, so their statistics never enable data skipping,
    and computing them is among the largest costs of writing the fact table.
    """
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return {
        f"parquet.column.statistics.enabled#{name}": "false" for name in string_columns
    }


def persistent_file_options() -> dict[str, str]:
    """Return writer options for long-lived, frequently read tables and monthly files.

    Zstandard halves the size of hexadecimal ids, which Snappy does not compress. Row groups are
    kept small because they cannot be split across tasks and one is buffered per open file.
    """
    return {"compression": "zstd", "parquet.block.size": str(_ROW_GROUP_BYTES)}
