"""Expose DataFrames, Parquet folders and transformations as SQL views."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flagfall.sources.literal import create_literal_df


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as a session-scoped temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a catalog view, such as 'marts.trips', creating its database if needed."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rpartition('.')[0]}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def build_folders_query(
    root: str, folders: Sequence[str], dtypes: Sequence[tuple[str, str]]
) -> str:
    """Build a query selecting columns from Parquet folders under `root`. `folders` may be empty."""
    if not folders:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{column}`" for column, dtype in dtypes
        )
        return f"SELECT {null_columns} WHERE false"
    select_list = ", ".join(f"`{column}`" for column, _ in dtypes)
    return f"SELECT {select_list} FROM parquet.`{root}/{{{','.join(folders)}}}`"


def transform_to_sql(
    spark: SparkSession, transform: Callable[..., DataFrame], *tables: str
) -> str:
    """Generate SQL for a transformation that selects, filters and joins tables.

    No two input tables may have the same list of column names. The catalog stores views only as SQL
    text, so generating it from the analyzed plan avoids maintaining a second copy of each model.
    """
    schemas = {table: spark.sql(f"SELECT * FROM {table}").schema for table in tables}
    table_by_columns = {tuple(schema.names): table for table, schema in schemas.items()}

    def to_sql(node) -> str:
        match node.nodeName():
            case "LocalRelation":
                return table_by_columns[tuple(node.schema().fieldNames())]
            case "ResolvedHint":
                return to_sql(node.child())
            case "Project":
                columns = node.projectList()
                select_list = ", ".join(
                    columns.apply(i).sql() for i in range(columns.size())
                )
                return f"(SELECT {select_list} FROM {to_sql(node.child())})"
            case "Filter":
                return f"(SELECT * FROM {to_sql(node.child())} WHERE {node.condition().sql()})"
            case "Join":
                join_clause = f"{to_sql(node.left())} {node.joinType().sql()} JOIN {to_sql(node.right())}"
                return (
                    f"(SELECT * FROM {join_clause} ON {node.condition().get().sql()})"
                )
        raise ValueError(f"a view cannot hold the step {node.nodeName()}")

    result_df = transform(
        *(create_literal_df(spark, [], schema) for schema in schemas.values())
    )
    return to_sql(result_df._jdf.queryExecution().analyzed())
