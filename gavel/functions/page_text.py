"""The text that a reader sees on an HTML page.

Pages leave out end tags, and what they hide depends on which elements are open.
So the reader keeps the open elements and ends them where HTML does.  Formatting
that HTML would open again in the next paragraph is not opened again.
"""

from __future__ import annotations

import html as references
import re

#: A comment, or a tag up to its end or that of the page; '>' inside quoted values doesn't end it.
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?P<closed>>?)"""
    r"|<[!?/][^>]*+>?|<\Z", re.S)
ATTRIBUTE = re.compile(r"""([^\s/=>][^\s/=>]*+)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]*+)))?+""")
NOT_DISPLAYED = re.compile(r"(?:^|[;{])\s*display\s*:\s*none\s*(?:!\s*important\s*)?(?:;|$)", re.I)

VOID = frozenset("area base basefont bgsound br col embed frame hr img input link meta param source track wbr".split())
#: Elements that may stand before the body.
HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
NEVER_SHOWN = frozenset("head script style template title".split())
#: Elements whose content isn't markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open paragraph.
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form header "
    "hgroup hr li listing main menu nav ol p plaintext pre search section summary table ul xmp".split())
#: Elements that nothing outside them can end.
SCOPE = frozenset("applet caption html marquee object table td template th".split())
SPECIAL = BLOCKS | SCOPE | frozenset("body button colgroup iframe select tbody textarea tfoot thead tr".split())
#: What a starting element ends, and the elements around which it stops looking.
CELLS, ROWS = frozenset(("td", "th")), frozenset(("td", "th", "tr"))
GROUPS = ROWS | {"tbody", "thead", "tfoot", "caption", "colgroup"}
TABLE = frozenset(("table", "template"))
LISTED = SPECIAL - {"address", "div", "p"}
ENDS = {
    "li": (frozenset(("li",)), LISTED), "dt": (frozenset(("dt", "dd")), LISTED), "dd": (frozenset(("dt", "dd")), LISTED),
    "td": (CELLS, TABLE), "th": (CELLS, TABLE), "tr": (ROWS | {"caption", "colgroup"}, TABLE),
    **dict.fromkeys(("tbody", "thead", "tfoot", "caption", "colgroup"), (GROUPS, TABLE)),
    "option": (frozenset(("option",)), SPECIAL), "optgroup": (frozenset(("option", "optgroup")), SPECIAL),
    "button": (frozenset(("button",)), SCOPE),
    "rt": (frozenset(("rt", "rp")), SPECIAL), "rp": (frozenset(("rt", "rp")), SPECIAL),
}


def _is_hidden(attributes: str) -> bool:
    given: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(attributes):
        given.setdefault(name.lower(), "".join(values))  # the first of repeated attributes counts
    return "hidden" in given or bool(NOT_DISPLAYED.search(references.unescape(given.get("style", ""))))


class _Open:
    """The open elements, each with whether it hides what it contains."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.hides: list[bool] = []

    def start(self, name: str, hides: bool) -> None:
        self.names.append(name)
        self.hides.append(hides)

    def end(self, names: frozenset, around: frozenset, outermost: bool = False, alone: bool = False) -> None:
        """End the nearest open element of these names (or the outermost), with those inside it.

        With ``alone``, blocks inside it and what they hold stay open.
        """
        found = None
        for i in range(len(self.names) - 1, -1, -1):
            if self.names[i] in names:
                found = i
                if not outermost:
                    break
            elif self.names[i] in around:
                break
        if found is not None:
            stop = found + 1 if alone and not SPECIAL.isdisjoint(self.names[found + 1:]) else len(self.names)
            del self.names[found:stop], self.hides[found:stop]


def visible_text(page: str) -> str:
    """All text of the page's body that is shown, in page order, with single blanks between words.

    Tags and comments count as white space, character references are decoded.
    Left out are the head, scripts, styles, templates and elements that the
    page itself hides (``hidden``, or ``display: none`` in their own style).  A tag
    cut off at the end of the page gives no text.
    """
    found, opened, in_head, at = [], _Open(), True, 0
    while at < len(page):
        tag = TOKEN.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text and not text.isspace() and not any(opened.hides):
            in_head = False
            found.append(text)
        if tag is None:
            break
        at = tag.end()
        found.append(" ")
        name = (tag["name"] or "").lower()
        if not name or not tag["closed"]:
            continue
        if tag["end"]:
            if name in FORMATTING:
                opened.end(frozenset((name,)), SCOPE, alone=True)
            elif name == "table" or name in GROUPS:
                opened.end(frozenset((name,)), TABLE - {name})
            elif name not in ("html", "body", "head"):
                around = SPECIAL if name not in SPECIAL else SCOPE | {"button", "ol", "ul"} if name in ("li", "p") else SCOPE
                opened.end(HEADINGS if name in HEADINGS else frozenset((name,)), around)
            continue
        in_head = in_head and name in HEAD
        hides = name in NEVER_SHOWN or (in_head and name in ("noscript", "noframes"))
        attributes = tag["attributes"]
        if name in RAW or (in_head and name == "noscript"):
            last = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
            stop = last.start() if last else len(page)
            if not hides and not any(opened.hides) and not _is_hidden(attributes):
                found.append(page[at:stop])
            at = stop
            continue
        if name in ("html", "head", "body"):
            if name == "body" and _is_hidden(attributes):
                opened.start(name, True)
            continue
        if name in BLOCKS:
            opened.end(frozenset("p"), SCOPE | {"button"})
            if name in HEADINGS and opened.names and opened.names[-1] in HEADINGS:
                opened.end(HEADINGS, SCOPE)
        if name == "a":
            opened.end(frozenset("a"), SCOPE, alone=True)
        elif name in ENDS:
            opened.end(*ENDS[name], outermost=name not in ("li", "dt", "dd", "button"))
        foreign = name in ("svg", "math") or "svg" in opened.names or "math" in opened.names
        if name not in VOID and not (foreign and attributes.endswith("/")):
            opened.start(name, hides or _is_hidden(attributes))
    return " ".join(references.unescape("".join(found)).split())
