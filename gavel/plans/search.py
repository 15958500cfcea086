"""Jobs that make the page archive and past auctions searchable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import search as S
from gavel.plans.common import materialize, output_dir, stored_auctions, stored_bids, write_table
from gavel.sources.tables import read_table


def auction_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readable text of every archived auction and listing page."""
    return S.page_texts(read_table(spark, data_dir, "auction_snapshots"), read_table(spark, data_dir, "listing_snapshots"))


def auction_search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the index that finds past auctions by a word of their item, bidders, winner or pages.

    Filter the table ``words`` by ``word``; Spark then skips the files and row groups
    of other words.  Rare words, by ``auctions_with_word``, tell auctions apart best.
    """
    out = output_dir(spark, "auction_search_index", out_dir)
    snapshots = read_table(spark, data_dir, "auction_snapshots")
    index = materialize(S.search_index(stored_auctions(spark, data_dir), stored_bids(spark, data_dir), snapshots,
                                       S.readable_pages(snapshots)))
    return write_table(S.in_word_order(S.with_frequency(index)), f"{out}/words")
