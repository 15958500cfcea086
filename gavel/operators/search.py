"""Readable text of archived pages, and an index of words to find past auctions by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.functions import html as H
from gavel.functions.page_text import visible_text
from gavel.functions.parse import link_parts
from gavel.operators.capture import POLL, parse_pages

WORD = r"[\p{L}\p{M}\p{N}]+"


def page_texts(auction_pages: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """One row per auction page and per listing page with the text that a reader sees.

    Pages are read where they are stored; copies of a poll are dropped afterwards, when only the text is left.
    """
    auctions = auction_pages.select(
        F.lit("auction").alias("kind"), "collector_id", F.col("auction_link").alias("link"), "poll_seq", "retrieval_time",
        link_parts(F.col("auction_link"))["auction_id"].alias("auction_id"), "html")
    listings = listing_pages.select(
        F.lit("listing").alias("kind"), "collector_id", F.col("base_url").alias("link"), "poll_seq", "retrieval_time",
        F.lit(None).cast("long").alias("auction_id"), "html")
    read = [H.read_pages(pages, visible_text, "text", T.StringType()) for pages in (auctions, listings)]
    return read[0].dropDuplicates(["collector_id", "link", "poll_seq"]).unionByName(read[1])


def readable_pages(snapshots: DataFrame) -> DataFrame:
    """(auction_link, text) of the auction pages that aren't bad."""
    texts = H.read_pages(snapshots.select(*POLL, "retrieval_time", F.col("html").alias("page_html"), "html"), visible_text,
                         "text", T.StringType())
    pages = parse_pages(texts.withColumnRenamed("page_html", "html"), carried=["text"])
    return pages.filter("phase <> 'bad'").select("auction_link", "text")


def words_of(text: Column) -> Column:
    """The different lower-cased words of a text that have a letter."""
    return F.array_distinct(F.filter(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), lambda w: w.rlike(r"\p{L}")))


def search_index(auctions: DataFrame, bids: DataFrame, links: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per word and auction, with the number of auctions that have the word.

    Words come from the auctions' item names, winners and vouchers, their bidders,
    the names in the watched ``links`` and the text of the ``pages``.  Words repeat
    in nearly every page of an auction, so they are combined before the shuffle;
    a word that all auctions have is counted from partial counts.
    """
    winner = F.when(F.col("winner") != "No Winner", F.col("winner"))
    named = links.select("auction_link").distinct().select(*[c.alias(n) for n, c in link_parts(F.col("auction_link")).items()])
    shown = pages.select(link_parts(F.col("auction_link"))["auction_id"].alias("auction_id"), "text")
    texts = [(auctions, "item_name", True), (named, "item_name", True), (auctions.select("auction_id", winner.alias("text")), "text", False),
             (auctions, "voucher", False), (bids.select("auction_id", "bidder").distinct(), "bidder", False), (shown, "text", False)]
    found = None
    for rows, column, in_name in texts:
        words = rows.filter("auction_id IS NOT NULL").select(
            F.explode(words_of(F.col(column))).alias("word"), "auction_id", F.lit(in_name).alias("in_item_name"))
        found = words if found is None else found.unionByName(words)
    return found.groupBy("word", "auction_id").agg(F.bool_or("in_item_name").alias("in_item_name"))


def with_frequency(index: DataFrame) -> DataFrame:
    """The index with ``auctions_with_word``; adaptive execution splits the join where a word is very frequent."""
    counts = index.groupBy("word").agg(F.count(F.lit(1)).alias("auctions_with_word"))
    return index.join(counts, "word")


def in_word_order(index: DataFrame) -> DataFrame:
    """The index sorted by word over all files, so that a search for a word reads only the part that holds it."""
    return index.repartitionByRange("word", "auction_id").sortWithinPartitions("word", "auction_id")
