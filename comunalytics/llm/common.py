"""Reading of the text tables and column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: White space that separates words: the space and the control characters tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null, empty and blank texts."""
    core = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(core == "", F.array().cast("array<string>")).otherwise(F.split(core, SPACE))


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores in front as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        out.append(name)
    return out


def total_before(rows: DataFrame, keys: list[str], amount: str, order: str, n_rows: int) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the earlier rows with the same ``keys``.

    The rows of a key are spread over parts by the hash of the unique column ``order``, and
    counted within a part; the totals of the parts, one small row each, are added up separately. So one
    key may hold any share of all rows. The order is arbitrary but fixed by ``order``.
    """
    parts = max(1, n_rows // 20_000)
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)))
    totals = rows.groupBy(*keys, "_part").agg(F.sum(amount).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_base", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    within = Window.partitionBy(*keys, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(totals, [*keys, "_part"]).withColumn(
        "before", F.col("_base") + F.coalesce(F.sum(amount).over(within), F.lit(0))).drop("_part", "_base")
