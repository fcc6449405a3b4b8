"""Row numbers within groups that stay exact and balanced when one group is huge.

``row_number().over(Window.partitionBy(g).orderBy(...))`` sends every row of a
group to one task. Here rows are range-partitioned on the full sort key (group
first), so the range partitioner splits a heavy group into slices of many partitions.
The partitions are checkpointed to fix their contents. Rows are numbered within
each slice, and the rows in a group's earlier slices are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.session import checkpoint_root


def row_number_within(df: DataFrame, group: str, order: list[Column], name: str,
                      partitions: int | None = None) -> DataFrame:
    """``df`` plus column ``name``: 1, 2, ... within each ``group`` in ``order``.

    ``order`` must make the order total within a group (end it with a unique
    column). Equal to ``row_number().over(Window.partitionBy(group).orderBy(*order))``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(n, F.col(group), *order).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    # A boundary cuts at most one group, so there are no more slices than groups and partitions together.
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_of")).agg(F.count("*").alias("_n"))
        .select("_group", "_of", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    within = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order))
    numbered = sliced.withColumn(name, within)
    same_slice = numbered[group].eqNullSafe(offsets["_group"]) & (numbered["_slice"] == offsets["_of"])
    return numbered.join(offsets, same_slice).withColumn(name, (F.col(name) + F.col("_before")).cast("int")).select(*df.columns, name)
