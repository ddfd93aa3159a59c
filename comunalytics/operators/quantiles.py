"""Exact percentiles without holding a whole group in one task.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
buffer, which is fine for short series but not for a group (such as one
high-frequency gauge) that may hold a large share of all rows. Here the exact
linear-interpolation percentile is found by selection instead:

1. a histogram of fixed-width buckets per group keeps count, sum, minimum and
   maximum per bucket. It is an ordinary aggregate (combined map-side), and its
   size is bounded by the value range over the bucket width, not by the rows;
2. the group size ``n`` fixes the two ranks needed, ``floor(p·(n-1))`` and the
   next, and running counts over the histogram locate their buckets;
3. a bucket holding a single value answers directly. Only buckets with spread
   (continuous values) are refined, by ranking just their rows; that second
   read of the rows is planned only when such a bucket is wanted, which one
   small query over the located buckets tells.

The same histogram also gives each group's count, sum, minimum and maximum,
so a roll-up needs one pass over the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comunalytics.operators.common import materialize


def bucket_of(value, width: float):
    """The histogram bucket of a value."""
    return F.floor(value / F.lit(width))


def histogram(df: DataFrame, keys, value: str, width: float, extra=(), keep_nulls: bool = False) -> DataFrame:
    """Per group and bucket: ``__c`` (count), ``__s`` (sum), ``__lo``/``__hi`` (min/max); nulls skipped.

    ``extra`` are more aggregate Columns to carry per bucket. With ``keep_nulls`` null values have
    a bucket of their own, null, so that the buckets of a group add up to all its rows.
    """
    v = df if keep_nulls else df.filter(F.col(value).isNotNull())
    return v.groupBy(*keys, bucket_of(F.col(value), width).alias("__b")).agg(
        F.count(F.lit(1)).alias("__c"), F.sum(value).alias("__s"),
        F.min(value).alias("__lo"), F.max(value).alias("__hi"), *extra)


def single_value_percentile(p: float):
    """Aggregate over a histogram whose buckets each hold one value: the exact ``p`` percentile.

    Each bucket enters once with its count as frequency, so the aggregate's
    buffer holds one entry per bucket, bounded by the value range over the
    bucket width rather than by the rows.
    """
    return F.percentile(F.col("__lo"), F.lit(p), F.col("__c"))


def percentile_from_histogram(hist: DataFrame, rows: DataFrame, keys, value: str, p: float, width: float,
                              name: str = "percentile") -> DataFrame:
    """Exact ``p`` percentile per group from its histogram; ``rows`` (the histogram's input) refine spread buckets."""
    keys = list(keys)
    before = F.sum("__c").over(Window.partitionBy(*keys).orderBy("__b")
                               .rowsBetween(Window.unboundedPreceding, -1))
    h = (hist.withColumn("__n", F.sum("__c").over(Window.partitionBy(*keys)))
         .withColumn("__start", F.coalesce(before, F.lit(0)))
         .withColumn("__pos", F.lit(p) * (F.col("__n") - 1))
         .withColumn("__rlo", F.floor("__pos"))
         .withColumn("__rhi", F.least(F.col("__rlo") + 1, F.col("__n") - 1)))

    def inside(r):
        return (F.col("__start") <= r) & (r < F.col("__start") + F.col("__c"))

    wanted = materialize(h.filter(inside(F.col("__rlo")) | inside(F.col("__rhi"))).select(
        *keys, "__b", "__start", "__c", "__lo", "__hi", "__pos", "__rlo", "__rhi"))
    direct = wanted.filter(F.col("__lo") == F.col("__hi")).select(
        *keys, "__pos", "__rlo",
        F.when(inside(F.col("__rlo")), F.col("__lo")).alias("__vlo"),
        F.when(inside(F.col("__rhi")), F.col("__lo")).alias("__vhi"))
    spread = wanted.filter(F.col("__lo") != F.col("__hi")).select(*keys, "__b", "__start", "__pos", "__rlo", "__rhi")
    if spread.limit(1).count() == 0:
        return _interpolate(direct, keys, name)
    picked = (rows.filter(F.col(value).isNotNull())
              .withColumn("__b", bucket_of(F.col(value), width))
              .join(spread, keys + ["__b"])
              .withColumn("__r", F.col("__start") - 1
                          + F.row_number().over(Window.partitionBy(*keys, "__b").orderBy(value)))
              .select(*keys, "__pos", "__rlo",
                      F.when(F.col("__r") == F.col("__rlo"), F.col(value)).alias("__vlo"),
                      F.when(F.col("__r") == F.col("__rhi"), F.col(value)).alias("__vhi")))
    return _interpolate(direct.unionByName(picked), keys, name)


def _interpolate(values: DataFrame, keys, name: str) -> DataFrame:
    both = values.groupBy(*keys).agg(
        F.max("__vlo").alias("__vlo"), F.max("__vhi").alias("__vhi"),
        F.first("__pos").alias("__pos"), F.first("__rlo").alias("__rlo"))
    result = F.col("__vlo") + (F.col("__pos") - F.col("__rlo")) * (F.col("__vhi") - F.col("__vlo"))
    return both.select(*keys, result.alias(name))


def exact_percentile(df: DataFrame, keys, value: str, p: float, bucket_width: float = 1.0,
                     name: str = "percentile", hist: DataFrame | None = None) -> DataFrame:
    """One row per group of ``keys`` with the exact ``p`` percentile of ``value`` (linear interpolation).

    Null values are ignored; a group without values gets no row. ``hist`` is the histogram of
    ``df`` with the same buckets, if it has been made already; it saves a pass over the rows.
    """
    v = df.select(*keys, F.col(value).cast("double").alias(value))
    hist = histogram(v, keys, value, bucket_width) if hist is None else hist.filter(F.col("__b").isNotNull())
    return percentile_from_histogram(hist, v, keys, value, p, bucket_width, name)
