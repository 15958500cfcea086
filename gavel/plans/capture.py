"""Capture jobs: archived auction pages to bid histories, outcomes and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import activity, archive
from gavel.operators import capture as K
from gavel.plans.common import materialize, output_dir, write_table
from gavel.sources.tables import read_table


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "auction_snapshots")


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed poll facts for a job that reads them in several branches: computed once
    (the page text is read and parsed once), kept in the checkpoint folder."""
    return materialize(K.page_facts(snapshots(spark, data_dir)))


def lazy_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed poll facts for a single-branch job: Catalyst prunes the unused fields."""
    return K.page_facts(snapshots(spark, data_dir))


def page_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.page_states(lazy_facts(spark, data_dir))


def quarantine_bad_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set aside unreadable pages: write their poll keys with the reason.

    Readable pages keep flowing without being copied: capture reads the
    snapshot table as it is and skips the polls whose phase is 'bad' (the
    same test that fills this table).
    """
    out = output_dir(spark, "quarantine_bad_snapshots", out_dir)
    return write_table(K.bad_pages(K.page_facts(snapshots(spark, data_dir))), f"{out}/quarantine")


def visible_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.visible_bids(lazy_facts(spark, data_dir))


def polls_until_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.until_close(facts(spark, data_dir)).select(*K.POLL, "retrieval_time", "phase")


def previous_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.previous_timer(K.until_close(facts(spark, data_dir)))


def first_seen_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = K.until_close(facts(spark, data_dir))
    return K.first_seen_bids(K.visible_bids(kept))


def number_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = K.until_close(facts(spark, data_dir))
    return K.number_bids(kept)


def capture_bid_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole capture: pages to the numbered bid history of each watch.

    Bad pages are reported (written with their reason) and skipped; the bids
    are written as a table and returned.
    """
    out = output_dir(spark, "capture_bid_history", out_dir)
    f = facts(spark, data_dir)
    K.bad_pages(f).write.mode("overwrite").parquet(f"{out}/bad_pages")
    return write_table(K.captured_bids(f), f"{out}/captured_bids")


def capture_auction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.auction_outcomes(K.page_facts(K.result_pages(snapshots(spark, data_dir))))


def auction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    f = facts(spark, data_dir)
    return K.auction_records(K.auction_outcomes(f), K.captured_bids(f))


def collector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.collector_overlap(snapshots(spark, data_dir))


def watch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    f = facts(spark, data_dir)
    return K.watch_coverage(f, K.captured_bids(f))


def collector_capture_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector and hour: polls, bad pages and bids captured."""
    f = facts(spark, data_dir)
    return activity.collector_capture_rate(f, K.captured_bids(f))


def thin_page_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the pages that captured bids and results rest on, and list them with the reason.

    Bids and results are then read from the written pages (table ``pages``) and
    compared with those of all pages; the job fails if they differ, so the rest
    of the archive is only given up after a run that succeeded.
    """
    out = output_dir(spark, "thin_page_archive", out_dir)
    every = facts(spark, data_dir)
    sighted = materialize(K.sighted_bids(K.until_close(every)))
    kept = write_table(archive.needed_pages(every, sighted), f"{out}/kept")
    pages = write_table(snapshots(spark, data_dir).join(kept.select(*K.POLL), K.POLL, "left_semi").dropDuplicates(K.POLL),
                        f"{out}/pages")
    thinned = materialize(K.page_facts(pages))
    for name, whole, rows in (("bids", K.with_auction_id(sighted), K.captured_bids(thinned)),
                              ("results", K.auction_outcomes(every), K.auction_outcomes(thinned))):
        differing = archive.differing_rows(whole, rows)
        if differing:
            raise RuntimeError(f"{differing} rows of the {name} differ between the kept pages and the whole archive")
    return kept
