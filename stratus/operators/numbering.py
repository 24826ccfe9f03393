"""Gap-free numbering and competition ranks without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task,
and ``monotonically_increasing_id()`` leaves gaps. Instead the rows are
range-partitioned on the ordering key (so a key holding a third of the data
still spans many partitions), sorted within partitions, and given a local
index. The tagged rows are checkpointed to the shared checkpoint folder, which
fixes partition contents for the two uses that follow and cuts the lineage. The
per-partition counts (one row per partition, a proven small bound) give each
partition its offset through a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import ensure_checkpoint_dir


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def number_rows(
    df: DataFrame,
    order: list[Column | str],
    id_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col``: 1..N with no gaps, following ``order``.

    Rows that are equal in every ordering column get consecutive ids in an
    unspecified order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = _partitions(df, num_partitions)
    pid = F.spark_partition_id()
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", pid)
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_pid", "_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_pid", "_local", "_offset")
    )


def competition_rank(
    df: DataFrame,
    value_col: str,
    rank_col: str,
    descending: bool = False,
    tie_break: str | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows with a strictly better value.

    Ties share the lowest rank and leave gaps; a NULL value gets a NULL rank.
    Built on :func:`number_rows`, so it never gathers all rows in one task.
    """
    value = F.col(value_col)
    key = value.desc() if descending else value.asc()
    order = [key] + ([F.col(tie_break).asc()] if tie_break else [])
    ranked = df.where(value.isNotNull())
    numbered = number_rows(ranked, order, "_pos")
    firsts = numbered.groupBy(value_col).agg(F.min("_pos").alias("_first"))
    with_rank = numbered.join(firsts, value_col).withColumn(rank_col, F.col("_first").cast("int")).drop("_pos", "_first")
    nulls = df.where(value.isNull()).withColumn(rank_col, F.lit(None).cast("int"))
    return with_rank.unionByName(nulls)
