"""Streams equal batch: rows shuffled across files, read one file per micro-batch,
with a stop and a restart from the checkpoint half-way."""

from __future__ import annotations

import collections
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gavel.operators import cleaning as C
from gavel.plans import analysis, capture, links
from gavel.schemas import BID_COLUMNS
from gavel.sources.maintained import MaintainedTable
from gavel.streaming import jobs

PARTS = 4


def _split(src_dir: str, name: str, dst_dir: str, seed: int) -> list[str]:
    """Write the table's rows, shuffled, into PARTS files; return their paths (not yet visible)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    df = table.to_pandas().sample(frac=1.0, random_state=seed)
    chunks = [df.iloc[i::PARTS] for i in range(PARTS)]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(dst_dir, f"_{name}-{i:02d}.tmp")
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False), path)
        paths.append(path)
    return paths


def _publish(paths: list[str], name: str) -> None:
    """Make staged files visible to the stream (renamed into the watched name pattern)."""
    for p in paths:
        os.rename(p, p.replace(f"_{name}-", f"{name}-").replace(".tmp", ".parquet"))


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def _bag(df, columns):
    return collections.Counter(_norm(tuple(r)) for r in df.select(*columns).collect())


def test_missing_polls_hold_up_nothing(spark, sf001, scratch):
    """Every fifth poll never arrives: the stream still equals the batch job over what is there."""
    pages = spark.read.parquet(f"{sf001}/auction_snapshots.parquet").filter("poll_seq % 5 <> 2")
    pages.coalesce(1).write.parquet(f"{scratch}/in/auction_snapshots.parquet")
    got = jobs.stream_capture_bids(spark, f"{scratch}/in/auction_snapshots.parquet", out_dir=f"{scratch}/out",
                                   file_glob="*.parquet")
    expected = capture.capture_bid_history(spark, f"{scratch}/in")
    assert _bag(got, expected.columns) == _bag(expected, expected.columns)


@pytest.mark.parametrize("stopped_at", ["_write", "_read", "_switch"])
def test_a_stop_between_writes_loses_nothing(spark, sf001, scratch, monkeypatch, stopped_at):
    bids = spark.read.parquet(f"{sf001}/bid_history.parquet").select(*BID_COLUMNS)
    first, second = bids.filter("bid_number % 2 = 0"), bids.filter("bid_number % 2 = 1")
    table = MaintainedTable(f"{scratch}/t", ["auction_id"], C.first_bid_copies, C.clean_bids, buckets=4)
    table(first, 0)
    table.refresh(spark, bids.schema)
    before = _bag(table.result(spark), BID_COLUMNS)

    def stop(*args):
        raise KeyboardInterrupt

    table(second, 1)
    with monkeypatch.context() as patch:
        patch.setattr(MaintainedTable, stopped_at, stop)
        with pytest.raises(KeyboardInterrupt):
            table.refresh(spark, bids.schema)
    assert _bag(table.result(spark), BID_COLUMNS) == before
    table(second, 1)  # the batch is repeated after the restart
    table.refresh(spark, bids.schema)
    table(second, 1)  # and once more after it was merged
    table.refresh(spark, bids.schema)
    assert _bag(table.result(spark), BID_COLUMNS) == _bag(C.clean_bids(bids), BID_COLUMNS)


def test_auctions_merge_into_an_existing_table(spark, sf001, scratch):
    expected = analysis.merge_auctions(spark, sf001)
    for _ in range(2):
        merged = analysis.merge_auctions_job(spark, sf001, out_dir=scratch)
        assert _bag(merged, expected.columns) == _bag(expected, expected.columns)


def _board(spark, data_dir):
    """The board worked out from the batch reports of the same pages."""
    outcomes = {(r.collector_id, r.auction_link): r for r in capture.capture_auction_outcomes(spark, data_dir).collect()}
    newest = {}
    for r in sorted(capture.visible_bids(spark, data_dir).collect(), key=lambda r: -r.row_pos):
        newest[r.collector_id, r.auction_link, r.poll_seq] = (r.price, r.bidder)
    board = {}
    for r in sorted(capture.polls_until_close(spark, data_dir).collect(), key=lambda r: r.poll_seq):
        if r.phase != "bad":
            watch = (r.collector_id, r.auction_link)
            shown = newest.get((*watch, r.poll_seq), (None, None))
            if r.phase == "closed":
                shown = (outcomes[watch].win_price, outcomes[watch].winner)
            board[watch] = (*watch, r.poll_seq, r.phase, *shown)
    return collections.Counter(board.values())


def test_board_shows_each_watch_at_its_last_readable_poll(spark, sf001, scratch):
    os.makedirs(f"{scratch}/in")
    staged = _split(sf001, "auction_snapshots", f"{scratch}/in", seed=3)
    kwargs = {"out_dir": f"{scratch}/out", "file_glob": "auction_snapshots-*.parquet", "max_files": 1}
    for paths in (staged[:2], staged[2:]):
        _publish(paths, "auction_snapshots")
        board = jobs.stream_auction_board(spark, f"{scratch}/in", **kwargs)
    columns = ["collector_id", "auction_link", "poll_seq", "phase", "price", "bidder"]
    assert _bag(board, columns) == _board(spark, sf001)


def test_a_table_stored_as_a_folder_is_streamed_whole(spark, sf001, scratch):
    os.makedirs(f"{scratch}/in/auction_snapshots.parquet")
    staged = _split(sf001, "auction_snapshots", f"{scratch}/in/auction_snapshots.parquet", seed=6)
    _publish(staged, "auction_snapshots")
    columns = ["sink", "auction_id", "bid_rows"]
    sent = _bag(jobs.stream_publish_auctions(spark, f"{scratch}/in"), columns)
    assert sent and sent == _bag(jobs.stream_publish_auctions(spark, sf001), columns)


def test_sinks_of_a_stream_without_closed_auctions_are_empty(spark, sf001, scratch):
    pages = pq.read_table(f"{sf001}/auction_snapshots.parquet").slice(0, 0)
    pq.write_table(pages, f"{scratch}/auction_snapshots.parquet")
    assert jobs.stream_publish_auctions(spark, scratch).collect() == []
