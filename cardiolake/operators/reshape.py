"""Unpivot columns so one aggregation can cover many fields, and build small DataFrames from local values."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    value_exprs: Mapping[str, Column],
    variable_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``value_exprs`` to long format, with each key in ``variable_col`` and its result in ``value_col``."""
    wide_df = df.select(
        *id_cols, *(expr.alias(name) for name, expr in value_exprs.items())
    )
    return wide_df.unpivot(list(id_cols), list(value_exprs), variable_col, value_col)


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model weights or report rows that must appear without data.

    Passing the rows as an Arrow table produces a local relation whose size is known to the optimizer.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
