"""Streaming jobs: each reads its tables as streams and maintains output tables.

Every job takes ``(spark, data_dir)``, runs with a checkpoint under its output
folder and returns the maintained table.  A call processes every file that has
arrived, brings the table up to date and stops; calling it again with the same
``out_dir`` resumes from the checkpoint.  ``trigger`` takes other Structured
Streaming triggers that end (for example ``{"once": True}``).

Each micro-batch is stored once as it arrives and merged at once, in the
buckets that its rows touch (``sources/maintained.py``), so the table and the
sinks follow the stream while it runs.  Results depend on neither the order of
arrival nor the split into batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.parse import link_parts
from gavel.operators import capture as K
from gavel.operators import cleaning as C
from gavel.operators import items as I
from gavel.operators import links as L
from gavel.operators import listing as S
from gavel.operators import monitor as M
from gavel.plans.common import output_dir
from gavel.plans.lake import publish, rows_in_sinks
from gavel.schemas import AUCTION_COLUMNS, BID_COLUMNS
from gavel.sources import records
from gavel.sources.maintained import DEFAULT_BUCKETS, MaintainedTable
from gavel.sources.tables import read_stream

DEFAULT_TRIGGER = {"availableNow": True}


def _maintain(stream: DataFrame, table: MaintainedTable, trigger: dict | None, publish_changes=None,
              report: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Merge each batch into the table as it arrives, and return the table's result when the stream has ended.

    A ``report`` over the whole result is written anew after each batch and returned instead.
    """
    spark, schema = stream.sparkSession, stream.schema

    def merge(batch: DataFrame, epoch: int) -> None:
        table(batch, epoch)
        table.refresh(spark, schema, publish_changes)
        if report is not None:
            _write_report(report(table.result(spark)), table.root)

    (stream.writeStream.option("checkpointLocation", f"{table.root}/_checkpoint")
     .trigger(**(trigger or DEFAULT_TRIGGER)).foreachBatch(merge).start().awaitTermination())
    table.refresh(spark, schema, publish_changes)  # makes an empty table where nothing has arrived yet
    if report is None:
        return table.result(spark)
    if records.latest(spark, f"{table.root}/report") is None:
        _write_report(report(table.result(spark)), table.root)
    return current_report(spark, table.root)


def _write_report(rows: DataFrame, root: str) -> None:
    """Write a report beside the earlier ones, which readers may still use, and make it the current one."""
    path = f"{root}/reports/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    records.write(rows.sparkSession, f"{root}/report", {"path": path})


def current_report(spark: SparkSession, root: str) -> DataFrame:
    """The report that a running or ended stream wrote last under its output folder."""
    return spark.read.parquet(records.latest(spark, f"{root}/report")["path"])


# ---- stored bids ----------------------------------------------------------------

def stream_clean_bids(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      trigger: dict | None = None, file_glob: str | None = None,
                      max_files: int | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Upsert stored bids as they arrive into a de-duplicated bid table keyed by
    (auction_id, price), renumbered by price within each auction."""
    root = output_dir(spark, "stream_clean_bids", out_dir)
    table = MaintainedTable(root, ["auction_id"], C.first_bid_copies, C.clean_bids, buckets)
    return _maintain(read_stream(spark, data_dir, "bid_history", file_glob, max_files), table, trigger)


# ---- link log ---------------------------------------------------------------------

def stream_new_links(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     trigger: dict | None = None, file_glob: str | None = None,
                     max_files: int | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Admissions of the link log maintained per link as events arrive in any order."""
    root = output_dir(spark, "stream_new_links", out_dir)
    table = MaintainedTable(root, ["auction_link"], L.unique_events, L.admissions, buckets)
    return _maintain(read_stream(spark, data_dir, "link_events", file_glob, max_files), table, trigger)


# ---- listing pages ------------------------------------------------------------------

def stream_watchlist_links(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           trigger: dict | None = None, file_glob: str | None = None,
                           max_files: int | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Watchable links discovered continuously from listing pages arriving as a stream.

    Pages are cut into passing cards on arrival (the page text is dropped
    there); the per-link first sighting and count are maintained per link.
    """
    root = output_dir(spark, "stream_watchlist_links", out_dir)
    cards = S.watchlist(S.card_rows(read_stream(spark, data_dir, "listing_snapshots", file_glob, max_files)))
    table = MaintainedTable(root, ["auction_link"], lambda rows: rows.dropDuplicates(["poll_seq", "card_pos"]),
                            S.links_from_cards, buckets)
    return _maintain(cards, table, trigger)


# ---- auction pages ------------------------------------------------------------------

def _polls_that_count(facts: DataFrame) -> DataFrame:
    """Distinct polls, without those after a watch's first closed page: no later page can make them count."""
    return K.until_close(facts.dropDuplicates(K.POLL)).select(*facts.columns)


def stream_capture_bids(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        trigger: dict | None = None, file_glob: str | None = None,
                        max_files: int | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Bids captured while auction pages arrive.

    What was read from each poll is kept, and the bids of a watch follow from
    the polls that are there: a poll that is late or never comes holds up nothing.
    """
    root = output_dir(spark, "stream_capture_bids", out_dir)
    facts = K.parse_pages(read_stream(spark, data_dir, "auction_snapshots", file_glob, max_files))
    return _maintain(facts, MaintainedTable(root, K.WATCH, _polls_that_count, K.captured_bids, buckets), trigger)


def stream_auction_board(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         trigger: dict | None = None, file_glob: str | None = None,
                         max_files: int | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """A live board of all watched auctions: current price, leading bidder and countdown.

    Only the latest poll of each watch is kept, so the board stays as small as
    the number of watches, and a late older page changes nothing.
    """
    root = output_dir(spark, "stream_auction_board", out_dir)
    facts = K.parse_pages(read_stream(spark, data_dir, "auction_snapshots", file_glob, max_files))
    return _maintain(facts, MaintainedTable(root, K.WATCH, K.latest_polls, K.auction_board, buckets), trigger)


def _finished(facts: DataFrame) -> DataFrame:
    return K.one_record_each(K.auction_records(K.auction_outcomes(facts), K.captured_bids(facts)))


def _send_finished(spark: SparkSession, data_dir: str, root: str, trigger: dict | None, file_glob: str | None,
                   max_files: int | None, buckets: int, sinks: Sequence[str], jdbc_url: str | None) -> DataFrame:
    """Finished auctions, kept as a table and sent to every enabled sink as they close.

    Each sink records the last batch whose auctions it holds, so after a stop
    in one sink the others are not written again.
    """
    facts = K.parse_pages(read_stream(spark, data_dir, "auction_snapshots", file_glob, max_files))
    keyed = facts.withColumn("auction_id", link_parts(F.col("auction_link"))["auction_id"])

    def send(auctions: DataFrame, arrived: DataFrame, epoch: int) -> None:
        waiting = [s for s in sinks if (records.latest(spark, f"{root}/sent/{s}") or {"epoch": -1})["epoch"] < epoch]
        changed = auctions.join(arrived.select("auction_id").distinct(), "auction_id", "left_semi")
        if waiting and not changed.isEmpty():
            publish(spark, changed, changed.select("auction_id", F.inline("bids")), root, waiting, jdbc_url,
                    lambda sink: records.write(spark, f"{root}/sent/{sink}", {"epoch": epoch}))

    table = MaintainedTable(root, ["auction_id"], _polls_that_count, _finished, buckets)
    return _maintain(keyed.filter("auction_id IS NOT NULL"), table, trigger, send)


def stream_finished_auctions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             trigger: dict | None = None, file_glob: str | None = None,
                             max_files: int | None = None, buckets: int = DEFAULT_BUCKETS,
                             sinks: Sequence[str] = ("lake",), jdbc_url: str | None = None) -> DataFrame:
    """Auctions stored once a watch of them reaches its closed page, with their bids.

    Each auction that closed, or that a late page may have changed, is sent to
    every enabled sink (see ``plans.lake.publish``).
    """
    root = output_dir(spark, "stream_finished_auctions", out_dir)
    return _send_finished(spark, data_dir, root, trigger, file_glob, max_files, buckets, sinks,
                          jdbc_url).drop("collector_id")


def stream_publish_auctions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            trigger: dict | None = None, file_glob: str | None = None,
                            max_files: int | None = None, buckets: int = DEFAULT_BUCKETS,
                            sinks: Sequence[str] = ("csv", "lake")) -> DataFrame:
    """Send each auction to every enabled file sink as it closes.

    Returns what the sinks then hold: one row per sink and auction, with the
    watch it came from and its number of bids.
    """
    root = output_dir(spark, "stream_publish_auctions", out_dir)
    finished = _send_finished(spark, data_dir, root, trigger, file_glob, max_files, buckets, sinks, None)
    sent = finished.select(F.explode(F.array(*map(F.lit, sinks))).alias("sink"), "auction_id", "collector_id", "auction_link")
    if not any(records.latest(spark, f"{root}/sent/{sink}") for sink in sinks):  # no auction has closed yet
        return sent.withColumn("bid_rows", F.lit(0).cast("long"))
    return (sent.join(rows_in_sinks(spark, root, sinks), ["sink", "auction_id"], "left")
            .withColumn("bid_rows", F.coalesce("bid_rows", F.lit(0)).cast("long")))


# ---- stored auctions and bids -----------------------------------------------------------

def _tagged(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    a = auctions.select(F.lit("auction").alias("kind"), *[F.col(c) for c in AUCTION_COLUMNS],
                        *[F.lit(None).cast(bids.schema[c].dataType).alias(f"b_{c}") for c in BID_COLUMNS])
    b = bids.select(F.lit("bid").alias("kind"), F.col("auction_id"),
                    *[F.lit(None).cast(auctions.schema[c].dataType).alias(c) for c in AUCTION_COLUMNS[1:]],
                    *[F.col(c).alias(f"b_{c}") for c in BID_COLUMNS])
    return a.unionByName(b)


def _split_tagged(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    auctions = df.filter(F.col("kind") == "auction").select(*AUCTION_COLUMNS)
    bids = df.filter(F.col("kind") == "bid").select(*[F.col(f"b_{c}").alias(c) for c in BID_COLUMNS])
    return auctions, bids


def _combine_tagged(df: DataFrame) -> DataFrame:
    auctions, bids = _split_tagged(df)
    return _tagged(C.merge_auctions(auctions), C.first_bid_copies(bids))


def _summaries(df: DataFrame) -> DataFrame:
    auctions, bids = _split_tagged(df)
    return I.auction_summary(auctions, bids)


def stream_item_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        trigger: dict | None = None, file_glob_auctions: str | None = None,
                        file_glob_bids: str | None = None, max_files: int | None = None,
                        buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Item statistics kept current while auctions and bids arrive as streams.

    Only auctions in touched buckets are summarised again; the statistics are
    then taken over all summaries, which are one row per auction.
    """
    root = output_dir(spark, "stream_item_summary", out_dir)
    stream = _tagged(read_stream(spark, data_dir, "auction", file_glob_auctions, max_files),
                     read_stream(spark, data_dir, "bid_history", file_glob_bids, max_files))
    return _maintain(stream, MaintainedTable(root, ["auction_id"], _combine_tagged, _summaries, buckets), trigger,
                     report=I.item_summary)


# ---- lake listing and fleet -------------------------------------------------------------

def stream_lake_freshness(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          trigger: dict | None = None, file_glob_objects: str | None = None,
                          file_glob_fleet: str | None = None, max_files: int | None = None,
                          buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Freshness decisions kept current while object listings and fleet polls arrive.

    Distinct object times and poll times are kept; the decisions are taken over
    them with each batch, each counting only objects at or before its poll.
    """
    root = output_dir(spark, "stream_lake_freshness", out_dir)
    objects = read_stream(spark, data_dir, "lake_objects", file_glob_objects, max_files)
    fleet = read_stream(spark, data_dir, "fleet_status", file_glob_fleet, max_files)
    stream = (objects.select(F.lit("object").alias("kind"), F.col("last_modified").alias("t"))
              .unionByName(fleet.select(F.lit("poll").alias("kind"), F.col("as_of").alias("t"))))

    def decisions(times: DataFrame) -> DataFrame:
        return M.lake_freshness(times.filter("kind = 'object'").select(F.col("t").alias("last_modified")),
                                times.filter("kind = 'poll'").select(F.col("t").alias("as_of")))
    return _maintain(stream, MaintainedTable(root, ["kind", "t"], DataFrame.distinct, buckets=buckets), trigger, report=decisions)
