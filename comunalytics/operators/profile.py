"""Column profiles for data checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: type, row count, nulls, distinct values, and numeric range, mean and deviation.

    Distinct values are counted column by column: in one aggregate for all columns each row would be
    held once for every column. The other measures come from one aggregate over the table, whose wide result
    row is then unpivoted to one row per column.
    """
    aggs, distinct = [F.count(F.lit(1)).alias("__n")], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n_null_{i}"))
        values = df.select(c.alias("value")).where("value is not null").distinct()
        distinct.append(values.agg(F.count("*").alias("n_distinct")).select(F.lit(i).alias("__i"), "n_distinct"))
        if isinstance(f.dataType, _NUMERIC):
            d = c.cast("double")
            aggs += [F.min(d).alias(f"min_{i}"), F.max(d).alias(f"max_{i}"),
                     F.avg(d).alias(f"mean_{i}"), F.stddev_samp(d).alias(f"std_{i}")]
        else:
            none = F.lit(None).cast("double")
            aggs += [none.alias(f"min_{i}"), none.alias(f"max_{i}"),
                     none.alias(f"mean_{i}"), none.alias(f"std_{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("__i"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col("__n").alias("n_rows"),
                     F.col(f"n_null_{i}").alias("n_null"),
                     F.col(f"min_{i}").alias("min_value"),
                     F.col(f"max_{i}").alias("max_value"),
                     F.col(f"mean_{i}").alias("mean_value"),
                     F.col(f"std_{i}").alias("stddev_value"))
            for i, f in enumerate(df.schema.fields)]
    return wide.select(F.inline(F.array(*rows))).join(reduce(DataFrame.union, distinct), "__i").select(
        "column_name", "data_type", "n_rows", "n_null", "n_distinct", "min_value", "max_value", "mean_value", "stddev_value")
