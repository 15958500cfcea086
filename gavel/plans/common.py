"""Helpers shared by the jobs: reading inputs, cleaned tables, writing outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators.cleaning import first_bid_copies, merge_auctions
from gavel.session import materialize, new_run_dir
from gavel.sources.tables import read_table


def stored_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bid_history")


def stored_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "auction")


def unique_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The auction table reduced to one row per auction_id."""
    return merge_auctions(stored_auctions(spark, data_dir))


def unique_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bid table reduced to one row per (auction_id, price), stored numbering kept."""
    return first_bid_copies(stored_bids(spark, data_dir))


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing an earlier version) and read it back.

    Reading the written table back cuts the lineage, so later steps reuse the
    stored result instead of recomputing it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
