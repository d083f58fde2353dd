"""Cube aggregation over a small number of dimensions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.operators.reshape import alias_columns, union_by_name


def cube_with_distinct(
    df: DataFrame,
    dimensions: Sequence[str],
    aggregates: Mapping[str, Column],
    id_column: str,
) -> DataFrame:
    """Compute a cube of additive aggregates and the exact distinct count of `id_column`.

    Returns `summed_over`, the dimensions, the aggregates and `distinct_ids`. `summed_over` is a
    bitmask of the rolled-up dimensions, with the first dimension as the most significant bit.

    A plain `cube` with a distinct count shuffles every id once per grouping set. Here ids are
    shuffled once to collect the set of cells each occurs in, which is bounded by the output size.
    Ids with the same set are counted together, and only those counts are expanded to grouping sets.
    """
    cell = F.struct(*dimensions)
    cell_totals = df.groupBy(*dimensions).agg(
        F.array(cell).alias("_cells"), *alias_columns(aggregates)
    )
    id_counts = (
        df.filter(F.col(id_column).isNotNull())
        .groupBy(id_column)
        .agg(F.sort_array(F.collect_set(cell)).alias("_cells"))
        .groupBy("_cells")
        .agg(F.count("*").alias("distinct_ids"))
    )

    def expand_grouping_sets(base_cell: Column) -> Column:
        bits = {name: 1 << i for i, name in enumerate(reversed(dimensions))}
        keys = []
        for grouping_id in range(2 ** len(dimensions)):
            values = {
                name: F.when(F.lit(not grouping_id & bits[name]), base_cell[name])
                for name in dimensions
            }
            keys.append(
                F.struct(
                    F.lit(grouping_id).alias("summed_over"), *alias_columns(values)
                )
            )
        return F.array(*keys)

    combined = union_by_name([cell_totals.drop(*dimensions), id_counts])
    measures = combined.drop("_cells").schema
    grouping_keys = F.array_distinct(
        F.flatten(F.transform("_cells", expand_grouping_sets))
    )
    measure_sums = {
        measure.name: F.coalesce(F.sum(measure.name), F.lit(0)).cast(measure.dataType)
        for measure in measures
    }
    return (
        combined.select(F.inline(grouping_keys), *measures.names)
        .groupBy("summed_over", *dimensions)
        .agg(*alias_columns(measure_sums))
    )
