"""Parsing of page text, links, keys and times into typed columns.

All functions are time-zone independent: hours and dates are derived from
epoch seconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavel.functions.text import py_strip
from gavel.schemas import MONEY


def money(text: Column) -> Column:
    """Price text such as ``$1,299.00`` as decimal(12,2).

    The text is stripped, its first character (the currency sign, whatever
    it is) dropped, thousands separators removed; NULL if not a number.
    """
    body = F.substring(py_strip(text), 2, 1 << 30)
    return F.replace(body, F.lit(","), F.lit("")).try_cast(MONEY)


def clock_seconds(text: Column) -> Column:
    """A countdown ``HH:MM:SS`` as seconds.

    Exactly three ':'-separated integers (surrounding white space allowed, no
    range check, so ``00:99:00`` is 5940); anything else is NULL.
    """
    parts = F.split(text, ":")
    h, m, s = (F.get(parts, i).try_cast("long") for i in range(3))
    total = h * 3600 + m * 60 + s
    return F.when(F.size(parts) == 3, total.try_cast("int"))


def link_parts(link: Column) -> dict[str, Column]:
    """Split an auction link at its first three hyphens.

    ``https://host/en/auction-<id>US-<item_id>-<item name>``: token 1 less its
    last two characters is the auction id (a 64-bit integer when all digits,
    else NULL), token 2 the item id, token 3 the item name with any later
    hyphens.  A hyphen in the host shifts the tokens and so gives a NULL id.
    """
    tokens = F.split(link, "-", 4)
    t1 = F.get(tokens, 1)
    id_text = F.substring(t1, 1, F.greatest(F.length(t1) - 2, F.lit(0)))
    auction_id = F.when(id_text.rlike(r"^[0-9]+$"), id_text.try_cast("long"))
    return {
        "auction_id": auction_id,
        "item_id": F.get(tokens, 2),
        "item_name": F.get(tokens, 3),
    }


def reversed_key(auction_id: Column) -> Column:
    """The auction id's decimal digits reversed, as a number (1230 gives 321)."""
    return F.reverse(auction_id.cast("string")).try_cast("long")


def first_integer(text: Column) -> Column:
    """The first run of digits in the text as a long, else 0 (``'25 Voucher Bids'`` gives 25)."""
    digits = F.regexp_extract(text, r"([0-9]+)", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("long")), F.lit(0).cast("long"))


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to its UTC clock hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.unix_seconds(end) - F.unix_seconds(start)
