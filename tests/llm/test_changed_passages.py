"""Changed copies: benchmark passages against a comparison of all spans, and aligned licence notices."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from gavel.llm import decontaminate, licenses
from gavel.llm.text import ALPHANUMERIC, hash_words, split_words


def _kind(span: list, wanted: list) -> int | None:
    """1 for an exact copy, 0 for one changed word, None for anything else."""
    n = len(wanted)
    if span == wanted:
        return 1
    may_lack = n - 1 >= decontaminate.SHARE * n
    if len(span) == n and may_lack and span[0] == wanted[0] and span[-1] == wanted[-1]:
        return 0 if sum(a != b for a, b in zip(span, wanted)) == 1 else None
    if len(span) == n - 1 and may_lack and n > 1:
        return 0 if any(span == wanted[:i] + wanted[i + 1:] for i in range(n)) else None
    if len(span) == n + 1:
        return 0 if any(span[:i] + span[i + 1:] == wanted for i in range(1, n)) else None
    return None


@pytest.mark.parametrize("words, length", [(3, 2), (3, 4), (4, 10), (2, 10), (30, 12), (2, 1)])
def test_phrases_match_a_search_of_all_spans(words, length):
    rng = random.Random(words * 100 + length)
    item = [f"w{rng.randrange(words)}" for _ in range(length)]
    texts = []
    for _ in range(60):  # made-up word rows around changed copies of the item
        copy = list(item)
        at = rng.randrange(len(copy))
        copy[at:at + rng.choice((0, 1))] = [f"w{rng.randrange(words + 1)}"] * rng.choice((0, 1))
        texts.append([f"w{rng.randrange(words + 1)}" for _ in range(rng.randrange(4))] + copy)
    wanted = decontaminate.phrases(["x"], [" ".join(item)], decontaminate.WINDOW)
    distinct = sorted({w for t in [*texts, item] for w in t})
    number = dict(zip(hash_words(split_words(pa.array(distinct), ALPHANUMERIC, lower=True)).tolist(), distinct))
    names = [number[h] for h in wanted.vocabulary.tolist()]
    term = np.array([names.index(w) if w in names else -1 for t in texts for w in t])
    text_of = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    found = {tuple(r) for r in decontaminate.find_phrases(term, text_of, wanted).tolist()}
    want, first = set(), 0
    for text in texts:
        for i, window in enumerate(wanted.windows):
            phrase = [names[w] for w in window if w >= 0]
            spans = {(s, n): _kind(text[s:s + n], phrase) for n in range(len(phrase) - 1, len(phrase) + 2) if n
                     for s in range(len(text) - n + 1)}
            exact = [s for (s, n), kind in spans.items() if kind == 1]
            for (s, n), kind in spans.items():
                whole = any(min(s, e) == s and e + len(phrase) <= s + n or e <= s and s + n <= e + len(phrase) for e in exact)
                if kind == 1 or (kind == 0 and not whole):
                    want.add((i, first + s, n, kind))
        first += len(text)
    assert found == want


def test_alignment_spans_changed_notices():
    template = np.arange(1, 41, dtype=np.uint64)
    changed = np.concatenate([template[:10], [90, 91, 92], template[10:20], template[22:30], [93], template[31:]]).astype(np.uint64)
    text = np.concatenate([np.full(20, 99), changed, np.full(7, 98)]).astype(np.uint64)
    assert licenses.align(text, template, 20, 8) == (37, 20, 20 + len(changed))
    assert licenses.align(text, template, 23, 8) == (37, 20, 20 + len(changed))
    assert licenses.align(template, template, 0, 8) == (40, 0, 40)
    assert licenses.align(text[:0], template, 0, 8)[0] == 0


def test_whole_licence_texts_are_aligned_like_short_notices(spark):
    texts = licenses.whole_texts()
    rows = []
    for name, text in texts.items():  # every 25th word is replaced and some are inserted
        words = text.split()
        words[5::25] = ["changed"] * len(words[5::25])
        rows.append((len(rows), "before it all " + " ".join(words[:60] + ["one", "more"] + words[60:]) + " after that"))
    found = {r.doc_id: r.notices for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for number, name in enumerate(texts):
        best = max(found[number], key=lambda n: n.end - n.start)
        assert best.license == name and 0.85 < best.coverage < 1
