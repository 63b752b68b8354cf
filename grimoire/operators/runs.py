"""Order-dependent results for keys of any size: previous values, running counts and as-of joins.

A plain window sorts all rows of a key in one task. Here a key's rows are split
into time buckets; each bucket is sorted alone, and one small row per key and
bucket carries what the buckets before it hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: str, seconds: int) -> Column:
    """The number of the ``seconds`` long span that holds the timestamp."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def with_previous(rows: DataFrame, value: str, order: Sequence[str], bucket: str, keys: Sequence[str]) -> DataFrame:
    """Add ``previous``: ``value`` of the row before, in ``order`` within ``keys``; null for a key's first row.

    ``value`` must not be null (wrap nullable fields in a struct), and ``bucket``
    must not decrease along ``order``.
    """
    places = [*keys, bucket]
    last = rows.groupBy(*places).agg(F.max(F.struct(*order, value))[value].alias("last"))
    carried = F.lag("last").over(Window.partitionBy(*keys).orderBy(bucket))
    inside = F.lag(value).over(Window.partitionBy(*places).orderBy(*order))
    return (rows.withColumn("inside", inside)
            .join(last.select(*places, carried.alias("carried")), places)
            .withColumn("previous", F.coalesce("inside", "carried")).drop("inside", "carried"))


def with_running_count(rows: DataFrame, flag: str, order: Sequence[str], bucket: str,
                       keys: Sequence[str] = ()) -> DataFrame:
    """Add ``running``: how many rows up to this one have ``flag``, in ``order`` within ``keys``.

    ``flag`` is a boolean column without nulls; ``bucket`` must not decrease along ``order``.
    """
    places = [*keys, bucket]
    totals = rows.groupBy(*places).agg(F.count_if(F.col(flag)).alias("total"))
    before = F.sum("total").over(Window.partitionBy(*keys).orderBy(bucket)) - F.col("total")
    inside = F.count_if(F.col(flag)).over(
        Window.partitionBy(*places).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("inside", inside)
            .join(totals.select(*places, before.alias("before")), places)
            .withColumn("running", F.col("before") + F.col("inside")).drop("inside", "before"))


def as_of(rows: DataFrame, ts: str, versions: DataFrame, since: str, keys: Sequence[str] = (), bucket_seconds: int = 86_400) -> DataFrame:
    """Add ``version`` to ``rows``: the last of ``versions`` with the same ``keys`` whose ``since`` is not after ``ts``.

    ``version`` is a struct of all other columns of ``versions``, led by ``since``;
    equal times go to the greatest struct. It is null where there is none. Rows and
    versions are sorted together, a key's time buckets each alone.
    """
    rest = [name for name in versions.columns if name not in (*keys, since)]
    known = versions.select(*keys, F.col(since).alias("_at"), F.struct(since, *rest).alias("_known"))
    asked = rows.select(*keys, F.col(ts).alias("_at"), F.struct(*rows.columns).alias("_row"))
    both = known.unionByName(asked, allowMissingColumns=True).withColumn("_bucket", time_bucket("_at", bucket_seconds))
    places = [*keys, "_bucket"]
    last = both.groupBy(*places).agg(F.max("_known").alias("_last"))
    carried = F.max("_last").over(Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    inside = F.max("_known").over(Window.partitionBy(*places).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("_inside", inside).where("_row is not null").join(last.select(*places, carried.alias("_carried")), places)
    return found.select("_row.*", F.coalesce("_inside", "_carried").alias("version"))
