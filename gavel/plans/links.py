"""Link discovery and tracking jobs over listing pages and the scanner's link log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import capture as K
from gavel.operators import fleet, funnel
from gavel.operators import links as L
from gavel.operators import listing as S
from gavel.plans.common import output_dir, write_table
from gavel.sources.tables import read_table


def new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.admissions(read_table(spark, data_dir, "link_events"))


def in_flight_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.in_flight_links(read_table(spark, data_dir, "link_events"))


def link_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.link_backlog(read_table(spark, data_dir, "link_events"))


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.listing_cards(read_table(spark, data_dir, "listing_snapshots"))


def watchlist_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.watchlist(S.listing_cards(read_table(spark, data_dir, "listing_snapshots")))


def discover_new_links(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scan the archived listing pages and write every link that passes the watchlist."""
    out = output_dir(spark, "discover_new_links", out_dir)
    pages = read_table(spark, data_dir, "listing_snapshots")
    return write_table(S.discovered_links(pages), f"{out}/discovered_links")


def auction_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link seen anywhere: watched pages, the link log and listing cards."""
    snaps = read_table(spark, data_dir, "auction_snapshots").select("auction_link")
    events = read_table(spark, data_dir, "link_events").select("auction_link")
    cards = S.listing_cards(read_table(spark, data_dir, "listing_snapshots")).select("auction_link")
    return S.auction_catalog(snaps.unionByName(events).unionByName(cards))


def auction_capture_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every auction with the steps it reached, from the listing page to the stored history."""
    return funnel.auction_capture_funnel(
        S.listing_cards(read_table(spark, data_dir, "listing_snapshots")), read_table(spark, data_dir, "link_events"),
        K.parse_pages(read_table(spark, data_dir, "auction_snapshots")), read_table(spark, data_dir, "auction"))


def fleet_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: how many links needed a worker at once, against the collectors that ran."""
    return fleet.fleet_demand_by_hour(read_table(spark, data_dir, "link_events"), read_table(spark, data_dir, "fleet_status"))
