"""Token alignment against a plain version that encodes each text by itself and compares all ends."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from gavel.llm import alignment

# Made-up texts: scripts, spaces, control characters and strings that look like special tokens.
PARTS = ["a", "the", " ", "  ", "   ", "\n", "\t", "é", "中文", "\U0001f600", "<s>", "</s>", "<|endoftext|>", "1", "23", "==", "'s",
         "don't", "\x00", " ", "\r\n", "ﬁ", "word", "Wörter", "x" * 30, "<0x0A>"]
SCHEMA = "doc_id long, text string, pair string, slice long, n_a string"


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(150)]
    return [None, "", " ", "▁", "one ▁ two", "the the the", "the the the", " " * 500, "=" * 3000 + "中" * 300, *made]


def plain(texts):
    """Result of every text, from tokens that are compared one by one."""
    a, b = tokenizers.Tokenizer.from_file(files()[0]), sentencepiece.SentencePieceProcessor(model_file=files()[1])
    a.encode_special_tokens = True
    letters = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    byte = {x: y for i in [*range(0x800), *range(0x800, 0xD800, 99), *range(0xE000, 0x110000, 999)]
            for x, y in zip(letters.pre_tokenize_str(chr(i))[0][0], chr(i).encode())}
    found, corpus = [], collections.Counter()
    for text in texts:
        if not text:
            found.append(([], [], []))
            continue
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        a_bytes = [bytes(byte[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b_ids, b.id_to_piece(b_ids))]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append(([], [], []))
            continue
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in (a_bytes, b_bytes)]
        groups, last = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append(tuple([i for i, e in zip(ids, side) if last < e <= end] for ids, side in zip((a_ids, b_ids), ends)))
            last = end
        found.append((a_ids, b_ids, groups))
        corpus.update({(x, y) for g in groups for x in g[0] for y in g[1]})
    top = collections.Counter()
    for (x, _), n in corpus.items():
        top[x] = max(top[x], n)
    out = []
    for a_ids, b_ids, groups in found:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        line = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        out.append((len(a_ids), len(b_ids), len(groups), len(links), sum(corpus[k] == top[k[0]] for k in links),
                    sum(corpus[k] for k in links), hashlib.sha256(line.encode()).hexdigest() if line else ""))
    return out


@pytest.mark.parametrize("tokens, links", [(alignment.SLICE_TOKENS, alignment.LINKS), (300, 50)])
def test_links_match_a_plain_alignment(spark, texts, monkeypatch, tokens, links):
    monkeypatch.setattr(alignment, "SLICE_TOKENS", tokens)
    monkeypatch.setattr(alignment, "LINKS", links)
    rows = [(i if i != 7 else None, t, "clash", 0, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = alignment.link_statistics(docs, *files()).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == {r[0]: want for r, want in zip(rows, plain(texts))}
    assert len(found) == len(texts)
    groups = {r.doc_id: r for r in alignment.aligned(docs, *files()).collect()}
    for row in found:
        group = groups[row.doc_id]
        assert (len(group.a_ids), len(group.b_ids), len(group.a_sizes)) == (row.n_a, row.n_b, row.n_groups)
        assert (sum(group.a_sizes), sum(group.b_sizes), len(group.b_sizes)) == (row.n_a, row.n_b, row.n_groups)


def test_long_stretches_are_linked_in_parts():
    a, b = np.array([5, 5, 6, 9]), np.array([1, 2, 2])
    sizes = np.array([3, 1]), np.array([2, 1])
    want = {(0, 5 << 32 | 1): 2, (0, 5 << 32 | 2): 2, (0, 6 << 32 | 1): 1, (0, 6 << 32 | 2): 1, (1, 9 << 32 | 2): 1}
    for limit in (1, 100):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(alignment, "LINKS", limit)
            pairs, owner, position, times = alignment.count_links(a, b, *sizes, np.array([0, 1]))
        assert {(int(o), int(pairs[p])): int(t) for o, p, t in zip(owner, position, times)} == want


def test_empty_table_has_no_rows(spark):
    assert alignment.link_statistics(spark.createDataFrame([], SCHEMA), *files()).count() == 0


def test_galloping_finds_positions():
    rng = np.random.default_rng(3)
    for size in (1, 5, 400):
        long = np.unique(rng.integers(0, 3 * size, 2 * size))
        short = np.unique(rng.choice(np.concatenate([long, rng.integers(0, long[-1] + 1, size)]), size))
        assert alignment.gallop(short, long).tolist() == np.searchsorted(long, short).tolist()
