"""A plain-Python replay of page capture, used as the brute-force check.

Pages are parsed into a small DOM with the standard library's html.parser
(a different technique from the jobs' regular expressions), then each watch's
polls are replayed one by one as a collector would: stop at the first closed
page, remember the previous countdown, keep the first sighting of each price.
"""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []

    def text(self) -> str:
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def iter(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.iter()


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [], None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, [(k, v or "") for k, v in attrs], self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_endtag(self, tag):
        n = self.cur
        while n is not self.root and n.tag != tag:
            n = n.parent
        if n is not self.root:
            self.cur = n.parent

    def handle_data(self, data):
        if self.cur.tag not in ("script", "style"):
            self.cur.children.append(data)


def parse(html: str) -> Node:
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def find_class(root: Node, tokens: str) -> list[Node]:
    want = " " + " ".join(tokens.split()) + " "
    return [n for n in root.iter() if want in " " + " ".join(n.attrs.get("class", "").split()) + " "]


def find_contains(root: Node, tag: str, attr: str, text: str) -> list[Node]:
    return [n for n in root.iter() if n.tag == tag and text in n.attrs.get(attr, "")]


def money(text):
    if text is None:
        return None
    try:
        return Decimal(text.strip()[1:].replace(",", "")).quantize(Decimal("0.01"))
    except (InvalidOperation, ValueError):
        return None


def clock(text):
    if text is None:
        return None
    try:
        h, m, s = text.split(":")
        return int(h) * 3600 + int(m) * 60 + int(s)
    except ValueError:
        return None


def page_state(html: str) -> dict:
    """Phase, countdown, lock flag, bid rows and result of one page."""
    root = parse(html)
    won = find_class(root, "won_price")
    timers = find_contains(root, "p", "class", "time large-timer")
    table = [n for n in root.iter() if n.attrs.get("id") == "bid-history"]
    if not re.search(r"</html\s*>", html, re.I):
        return {"phase": "bad", "reason": "truncated"}
    if not won and (not timers or not table):
        return {"phase": "bad", "reason": "foreign"}
    if won:
        price_text = won[0].text()
        if not re.search(r"\d", price_text):
            return {"phase": "closing"}
        winners = find_class(root, "won_username")
        winner = winners[0].text() if winners else None
        if winner == "No Winner":
            actual = Decimal("0.00")
        else:
            bd = find_class(root, "price-breakdown")
            fr = find_class(bd[0], "float-right") if bd else []
            actual = money(fr[0].text()) if fr else None
        vouchers = find_class(root, "tooltip-bottom voucher-on")
        return {"phase": "closed", "winner": winner, "win_price": money(price_text), "actual_price": actual,
                "voucher": vouchers[0].text() if vouchers else None,
                "bidomatic_on": bool(find_class(root, "tooltip-bottom bidomatic-on"))}
    locked = any("tooltip-bottom locked big" in n.attrs.get("class", "") and "display: block;" in n.attrs.get("style", "")
                 for n in root.iter() if n.tag == "div")
    rows = []
    for pos, tr in enumerate([n for n in table[0].iter() if n.tag == "tr"][:8]):
        cells = [n for n in tr.iter() if n.tag == "td"]
        rows.append((pos, [c.text() for c in cells]))
    return {"phase": "live", "timer": clock(timers[0].text()), "lock": locked, "rows": rows}


def replay_watch(polls: list[tuple]) -> tuple[list[dict], dict | None]:
    """polls: (poll_seq, retrieval_time, html) of one watch, any order, copies allowed.

    Returns the numbered bids and the outcome of the first closed page (or None).
    """
    seen_polls = {}
    for seq, t, html in polls:
        seen_polls.setdefault(seq, (t, html))
    bids, prices, prev_timer, outcome = [], set(), None, None
    for seq in sorted(seen_polls):
        t, html = seen_polls[seq]
        st = page_state(html)
        if st["phase"] == "closed":
            outcome = dict(st, closed_poll_seq=seq)
            break
        if st["phase"] != "live":
            continue
        for pos, cells in reversed(st["rows"]):
            if len(cells) > 2 and re.search(r"\d", cells[2]):
                price = money(cells[2])
                if price is None or price in prices:
                    continue
                prices.add(price)
                bids.append({"bid_number": len(bids), "bidder": cells[1], "price": price,
                             "bid_method": cells[3] if len(cells) > 3 else None,
                             "seconds_remaining": prev_timer, "retrieval_time": t, "lock_state": st["lock"]})
        prev_timer = st["timer"]
    return bids, outcome


def listing_cards(base_url: str, html: str) -> list[tuple]:
    """(card_pos, link, price, seconds) for each card of a listing page."""
    root = parse(html)
    cards = find_contains(root, "div", "class", "auction-item-wrapper normal")
    out = []
    for pos, card in enumerate(cards):
        anchors = [n for n in card.iter() if n.tag == "a"]
        h3 = [n for n in card.iter() if n.tag == "h3"]
        h2 = find_contains(card, "h2", "class", "time bold")
        out.append((pos, base_url + anchors[0].attrs.get("href", ""), money(h3[0].text()) if h3 else None,
                    clock(h2[0].text()) if h2 else None))
    return out


def passes_watchlist(price, seconds) -> bool:
    if seconds is None:
        return False
    cheap = price is not None and Decimal("0") < price < Decimal("0.05")
    return cheap or 20 <= seconds <= 600


def split_link(link: str):
    parts = link.split("-", 3)
    token = parts[1][:-2] if len(parts) > 1 else ""
    auction_id = int(token) if token.isdigit() and token.isascii() else None
    return auction_id, parts[2] if len(parts) > 2 else None, parts[3] if len(parts) > 3 else None
