"""Ranks and neighbours within a key, without sending a whole key to one task.

A single auction may hold a large share of all bids, so a window partitioned
by auction alone would put that auction in one task.  These helpers split
each key into blocks of the ordering column, work inside blocks, and stitch
the blocks together through small per-block summaries:

* ``rank_within`` numbers rows 0, 1, 2... by an ordering column.  Blocks are
  ranges of that column; each block's offset is the row count of the lower
  blocks, computed on a per-(key, block) count table.
  Times are ranked as distinct seconds, so that a block of one day holds at
  most 86,400 rows however busy the day was.
* ``with_previous`` gives each row the values of the 1..n rows before it in
  rank order.  Blocks are ranges of the dense rank, so every block but the
  last holds exactly ``block`` rows; the last n rows of each block are copied
  into the next block, then a plain ``lag`` inside the block is exact.
* ``with_row_before`` gives each row the values of the one row before it, by an
  ordering column without ties.  It needs no ranks, so wide rows are shuffled
  once: the first row of a block takes the last row of the block before it from
  a table that holds one row for each further block of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, keys: Sequence[str], order: str, rank_col: str,
                bucket_width: float, tiebreak: Sequence[Column] = ()) -> DataFrame:
    """Add a 0-based rank of ``order`` (ascending) within ``keys``.

    ``bucket_width`` is the range of ``order`` values handled by one block;
    rows with equal ``order`` values are ordered by ``tiebreak``.
    """
    keys = list(keys)
    blk = "__rank_block"
    blocked = df.withColumn(blk, F.floor(F.col(order) / F.lit(bucket_width)).cast("long"))
    counts = blocked.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, blk, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    inner = Window.partitionBy(*keys, blk).orderBy(F.col(order), *tiebreak)
    ranked = blocked.withColumn("__inner", F.row_number().over(inner) - 1)
    return (ranked.join(offsets, on=[*keys, blk], how="inner")
            .withColumn(rank_col, (F.col("__offset") + F.col("__inner")).cast("int"))
            .drop(blk, "__offset", "__inner"))


def with_previous(df: DataFrame, keys: Sequence[str], rank_col: str,
                  columns: Sequence[str], n: int = 2, block: int = 4096) -> DataFrame:
    """Add ``prev<k>_<col>`` for k in 1..n: the value ``k`` ranks earlier, NULL before the first.

    ``rank_col`` must be a dense 0-based rank within ``keys``.
    """
    keys = list(keys)
    blk, carry = "__prev_block", "__carry"
    base = df.withColumn(blk, F.floor(F.col(rank_col) / block).cast("long")).withColumn(carry, F.lit(False))
    halo = (base.filter(F.pmod(F.col(rank_col), F.lit(block)) >= block - n)
            .withColumn(blk, F.col(blk) + 1).withColumn(carry, F.lit(True)))
    w = Window.partitionBy(*keys, blk).orderBy(rank_col)
    out = base.unionByName(halo)
    for k in range(1, n + 1):
        for c in columns:
            out = out.withColumn(f"prev{k}_{c}", F.lag(c, k).over(w))
    return out.filter(~F.col(carry)).drop(blk, carry)


def with_row_before(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str],
                    bucket_width: float) -> DataFrame:
    """Add ``before_<col>``: the value in the row before by ``order``, NULL in a key's first row.

    No two rows of a key may have the same ``order``; ``bucket_width`` is the
    range of ``order`` values handled by one block.
    """
    keys = list(keys)
    blk = "__before_block"
    blocked = df.withColumn(blk, F.floor(F.col(order) / F.lit(bucket_width)).cast("long"))
    last = blocked.groupBy(*keys, blk).agg(*[F.max_by(c, order).alias(c) for c in columns])
    blocks = Window.partitionBy(*keys).orderBy(blk)
    edges = (last.select(*keys, blk, F.row_number().over(blocks).alias("__block_number"),
                         *[F.lag(c).over(blocks).alias(f"__edge_{c}") for c in columns])
             .filter("__block_number > 1").drop("__block_number"))
    inner = Window.partitionBy(*keys, blk).orderBy(order)
    out = blocked.select("*", (F.row_number().over(inner) == 1).alias("__first"),
                         *[F.lag(c).over(inner).alias(f"__in_{c}") for c in columns])
    return out.join(edges, [*keys, blk], "left").select(
        *df.columns, *[F.when(F.col("__first"), F.col(f"__edge_{c}")).otherwise(F.col(f"__in_{c}")).alias(f"before_{c}")
                       for c in columns])


def running_sum(df: DataFrame, order: str, values: Sequence[str], block_width: float,
                keys: Sequence[str] = ()) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows with ``order`` at or before this row's.

    Rows with equal ``order`` values get the same total.  Blocks are ranges
    of ``order``; a block's offset is the sum of the lower blocks' totals,
    taken from a per-block table, so no task ever holds all rows.
    """
    return _running(df, order, values, block_width, keys, "sum")


def running_max(df: DataFrame, order: str, values: Sequence[str], block_width: float,
                keys: Sequence[str] = ()) -> DataFrame:
    """Add ``cum_<v>``: the maximum of ``v`` over rows with ``order`` at or before this row's
    (NULL values skipped), computed blockwise like ``running_sum``."""
    return _running(df, order, values, block_width, keys, "max")


def _running(df: DataFrame, order: str, values: Sequence[str], block_width: float,
             keys: Sequence[str], how: str) -> DataFrame:
    keys = list(keys)
    agg = F.sum if how == "sum" else F.max
    blk = "__run_block"
    blocked = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_width)).cast("long"))
    totals = blocked.groupBy(*keys, blk).agg(*[agg(v).alias(f"__t_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, blk, *[agg(f"__t_{v}").over(before).alias(f"__o_{v}") for v in values])
    upto = Window.partitionBy(*keys, blk).orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    out = blocked
    for v in values:
        out = out.withColumn(f"__in_{v}", agg(v).over(upto))
    out = out.join(offsets, on=[*keys, blk], how="inner")
    for v in values:
        o, i = F.col(f"__o_{v}"), F.col(f"__in_{v}")
        if how == "sum":
            total = F.coalesce(o, F.lit(0)) + F.coalesce(i, F.lit(0))
        else:
            total = F.greatest(o, i)
        out = out.withColumn(f"cum_{v}", total).drop(f"__o_{v}", f"__in_{v}")
    return out.drop(blk)
