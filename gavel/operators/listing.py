"""Listing pages: auction cards, the watchlist filter, discovered links, link catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.functions import html as H
from gavel.functions.parse import clock_seconds, link_parts, money

CARDS = T.ArrayType(T.StructType().add("href", "string").add("price", "string").add("timer", "string"))

# Watchlist defaults: cheap (0 < price < 0.05) or ending soon (20 s to 10 min).
MAX_PRICE = "0.05"
MIN_SECONDS = 20
MAX_SECONDS = 600


CARD = H.Selector("div", contained={"class": "auction-item-wrapper normal"})
LINK, PRICE = H.Selector("a"), H.Selector("h3")
TIMER = H.Selector("h2", contained={"class": "time bold"})


def read_cards(page: str) -> list[dict]:
    """Link, price and countdown of each auction card of a listing page, as shown."""
    page = H.without_scripts(page)
    return [{"href": next((H.attribute(link, "href") for link in LINK.tags(card)), None),
             "price": H.text_of(PRICE.first(card)),
             "timer": H.text_of(TIMER.first(card))}
            for card in CARD.contents(page)]


def listing_cards(pages: DataFrame) -> DataFrame:
    """One row per card per scan: link, current price and countdown.

    The link is base_url concatenated with the card's first ``a@href``
    (unnormalised); the price is the first h3's text; the countdown the first
    h2 whose class contains 'time bold'.  Each is looked for inside the card
    only.
    """
    return card_rows(pages).drop("retrieval_time")


def card_rows(pages: DataFrame) -> DataFrame:
    """``listing_cards`` plus the scan's retrieval_time."""
    scans = pages.select("poll_seq", "retrieval_time", "base_url", "html")
    cards = H.read_pages(scans, read_cards, "cards", CARDS).select(
        "poll_seq", "retrieval_time", "base_url", F.posexplode("cards").alias("card_pos", "card"))
    return cards.select(
        "poll_seq", "retrieval_time", F.col("card_pos").cast("int"),
        F.concat("base_url", "card.href").alias("auction_link"),
        money(F.col("card.price")).alias("current_price"),
        clock_seconds(F.col("card.timer")).alias("seconds_remaining"),
    )


def worth_watching(max_price: str = MAX_PRICE, min_seconds: int = MIN_SECONDS,
                   max_seconds: int = MAX_SECONDS) -> Column:
    """Whether a card has a readable countdown and (0 < price < max_price or
    min_seconds <= seconds <= max_seconds).  A NULL price passes only by time."""
    p, s = F.col("current_price"), F.col("seconds_remaining")
    cheap = F.coalesce((p > 0) & (p < F.lit(max_price).cast("decimal(12,2)")), F.lit(False))
    return s.isNotNull() & (cheap | s.between(min_seconds, max_seconds))


def watchlist(cards: DataFrame, max_price: str = MAX_PRICE, min_seconds: int = MIN_SECONDS,
              max_seconds: int = MAX_SECONDS) -> DataFrame:
    """The cards that are worth watching."""
    return cards.filter(worth_watching(max_price, min_seconds, max_seconds))


def with_link_parts(df: DataFrame, link: str = "auction_link") -> DataFrame:
    parts = link_parts(F.col(link))
    return df.select("*", *[c.alias(n) for n, c in parts.items()])


def discovered_links(pages: DataFrame) -> DataFrame:
    """Each link passing the watchlist: first scan where it passed, its time, and how often it passed."""
    return links_from_cards(watchlist(card_rows(pages)))


def links_from_cards(passing: DataFrame) -> DataFrame:
    """Per link of the passing cards (with their scan's retrieval_time): first sighting and count."""
    per_link = passing.groupBy("auction_link").agg(
        F.min(F.struct("poll_seq", "retrieval_time")).alias("first"),
        F.count(F.lit(1)).alias("times_listed"))
    return with_link_parts(per_link).select(
        "auction_link", "auction_id", "item_id", "item_name",
        F.col("first.poll_seq").alias("first_poll_seq"),
        F.col("first.retrieval_time").alias("first_seen_time"),
        F.col("times_listed").cast("long"))


def auction_catalog(links: DataFrame) -> DataFrame:
    """Distinct links split into auction id, item id and item name; bad_link when the id is not numeric."""
    return with_link_parts(links.select("auction_link").distinct()).select(
        "auction_link", "auction_id", "item_id", "item_name",
        F.col("auction_id").isNull().alias("bad_link"))
