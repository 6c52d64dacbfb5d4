"""DataFrame reshaping helpers shared by several operators."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline
from pyspark.sql.types import StructType

from fadeout.functions.text import sql_name


def aggregate_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute several aggregate rows in one pass. Each row spec maps output columns to SQL aggregates.

    Without ``by``, one row per spec is returned even if the input is empty.
    """
    struct_fields = (
        ", ".join(f"{sql} AS {sql_name(name)}" for name, sql in spec.items())
        for spec in row_specs
    )
    array_sql = (
        "array(" + ", ".join(f"struct({fields})" for fields in struct_fields) + ")"
    )
    return (
        df.groupBy(*by).agg(expr(array_sql).alias("_rows")).select(*by, inline("_rows"))
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    value_type: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to long format, with their names in ``variable_col`` and their values in ``value``."""
    quoted_cols = [sql_name(column) for column in columns]
    cast_df = df.selectExpr(
        *keep, *(f"CAST({c} AS {value_type}) AS {c}" for c in quoted_cols)
    )
    return cast_df.unpivot(list(keep), quoted_cols, variable_col, "value")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of precomputed metrics, using Arrow so that no Python workers are needed."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
