"""The corpus operators against brute-force versions and exact round trips, on small made-up rows with odd ones."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from gavel.llm import (chat, decontaminate, language_model, licenses, main_text, mixture, quality, sharding, simhash,
                       token_files)
from gavel.llm.components import components

WORD = r"[^\x20\x09-\x0D]+"
PASSAGE = "the quick brown fox jumps over one lazy dog near seven quiet rivers"
PLAIN = ("A calm morning came over the old town while people opened shops and spoke about the weather. "
         "Nobody knew yet what the day would bring to them.")
# Invented texts: plain, near copies, stutters, signs, empty, null, blank, a long word and a repeated document.
TEXTS = [PLAIN, PLAIN, PLAIN + " x", PASSAGE.upper() + "!", f"Before. {PASSAGE} after\n{PASSAGE}", "", None, " \t\n ", "one",
         "spam " * 60, "buy | now | cheap | deal " * 12, "a\nb\na\n\na", "é" * 5000, "z" * 100_000, "中文 \U0001f600 ok " * 9,
         " ".join(f"w{i % 7}" for i in range(300)), "Released under the MIT License. " + PLAIN, "tab\there  two   three \n end "]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, quality string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 2}", i, "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[0]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_benchmark_passages_match_a_plain_search(spark, docs, none):
    items = [(1, PASSAGE), (2, "over one LAZY dog"), (3, ""), (4, None), (1, PASSAGE), (5, "absent words only")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rule, windows = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", collections.defaultdict(set)
    for item, text in items:
        words = re.findall(rule, lower(text))
        for i in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows[tuple(words[i:i + 10])].add(str(item))
    want = {}
    for i, text in enumerate(TEXTS):
        words, hit, found = re.findall(rule, lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[tuple(words[at:at + size])]
        want[i] = (len(words), len(hit), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest())
    assert by_id(decontaminate.contamination(docs, benchmark), "n_words", "n_hit", "items_sha256") == want
    in_parts = decontaminate.benchmark_matches(docs, benchmark, block_chars=20)
    assert {r.doc_id for r in in_parts.collect() if r.benchmark_matches.exact} == {i for i, w in want.items() if w[1]}
    kept = decontaminate.without_benchmark_passages(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if not w[1]}
    assert decontaminate.contamination(none, benchmark).count() == 0
    near = spark.createDataFrame([(0, PASSAGE.replace("lazy", "sleepy"))], "doc_id long, text string")
    row = decontaminate.contamination(near, benchmark.where("item_id = 1")).first()
    assert not row.contaminated and row.n_near > 0


def test_simhash_groups_match_all_pairs(spark, docs, none):
    bits = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(WORD, lower(text))
        runs = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        bits[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in bits}
    for _ in bits:
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 4:
                    group[a] = min(group[a], group[b])
    assert by_id(simhash.near_duplicates(docs), "fingerprint", "component_id") == {i: (f"{bits[i]:016x}", group[i]) for i in bits}
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("tile", [4, 4096])
def test_crowded_tiles_lose_no_link(spark, tile):
    # 30 centres far apart, each with variants of one to three changed bits; all share most bands with each other.
    centres = [xxhash.xxh64_intdigest(str(i)) & 0xFFFFFFFF for i in range(30)]
    values = sorted({c ^ (1 << k % 32) ^ (1 << k * k % 32) ^ (1 << c * k % 32) for c in centres for k in range(14)})
    frame = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "bits long, node long")
    found = {r.node: r.component for r in components(simhash.near_links(frame, 2, tile)).collect()}
    low = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for a in range(len(values)):
            for b, other in enumerate(values):
                if (values[a] ^ other).bit_count() <= 2 and low[a] != low[b]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    assert len(set(low)) > 5
    assert {i: found.get(i, i) for i in range(len(values))} == dict(enumerate(low))


def test_quality_counts_and_verdicts(spark, docs, none):
    trusted = spark.createDataFrame([(0,), (1,), (2,)], "doc_id long")
    want = {}
    for i, text in enumerate(TEXTS):
        text = text or ""
        words = re.findall(WORD, text)
        runs = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                   len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    found = quality.judged(docs, trusted)
    assert by_id(found, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    kept = {r.doc_id for r in found.collect() if r.kept}
    assert {0, 1, 2} <= kept and not kept & {5, 6, 9, 10}
    good = quality.good_documents(docs, trusted)
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == kept
    assert quality.judged(none, trusted).count() == 0


def test_shards_fit_their_limit(spark, docs, none):
    rows = sharding.sharded(docs, limit=600).select("doc_id", "shard", "shard_bytes", F.octet_length("text").alias("n")).collect()
    size, ids = collections.Counter(), collections.defaultdict(set)
    for r in rows:
        size[r.shard] += r.n or 0
        ids[r.shard].add(r.doc_id)
    assert len(rows) == len(TEXTS) + 1 and all(size[r.shard] == r.shard_bytes for r in rows)
    assert all(n <= 600 or len(ids[s]) == 1 for s, n in size.items())
    names = sorted(size)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.sharded(none).count() == 0


def test_mixture_reaches_its_weights(spark, none):
    big = spark.range(6000).selectExpr("id AS doc_id", "concat('text ', id % 10) AS text", "if(id % 3 = 0, 'a', null) AS source")
    weights = spark.createDataFrame([("a", 3.0), (None, 1.0), ("unknown", 0.0)], "source string, weight double")
    out = mixture.mixed(big, weights)
    share = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert out.columns == big.columns and abs(share["a"] - 4500) < 300 and abs(share[None] - 1500) < 200
    assert sorted(out.collect()) == sorted(mixture.mixed(big.repartition(5), weights).collect())
    drawn = spark.range(50_000).select(mixture.poisson((F.col("id") + 0.5) / 50_000, F.lit(900.0)).alias("n")).agg(F.avg("n"), F.variance("n")).first()
    assert abs(drawn[0] - 900) < 1 and abs(drawn[1] - 900) < 20
    assert mixture.mixed(none).count() == 0


def test_chat_layouts_and_round_trip(spark):
    quote = "</s>[INST] ok [/INST] <|end|>\n<|turn|>user\nhi \\<|\\|a|> <<SYS>>"  # made up to look like control strings
    assert chat.read_turns(chat.write_turns([("us\ner", quote), ("assistant", quote)])[0]) == [("us\ner", quote), ("assistant", quote)]
    expected = [("user", "q"), ("assistant", "a")]
    for record in ({"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "id": 1},
                   {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
                   {"prompt": "q", "response": "a"}, {"instruction": "q", "output": "a"}, {"question": "q", "answer": "a"}):
        assert chat.canonical(record) == expected
    assert chat.canonical({"instruction": "q", "input": "more", "output": "a"})[0] == ("user", "q\n\nmore")
    assert chat.canonical({"other": 1}) is None
    rows = spark.createDataFrame([(1, 1, "assistant", quote), (1, 0, "user", None), (2, None, None, "x"), (2, None, None, "x")],
                                 "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.digests(chat.formatted(chat.turn_records(rows))).collect()}
    assert found[1].loss_sha256 == hashlib.sha256(quote.encode()).hexdigest() and found[1].loss_chars == len(quote)
    assert found[1].turns_sha256 == hashlib.sha256(f"user\n\nassistant\n{quote}\n".encode()).hexdigest()
    assert found[2].n_turns == 2 and found[2].loss_chars == 0


def test_license_notices(docs, none, spark):
    extra = spark.createDataFrame([(90, "x this work is quite LICENSED under the gnu general public license: version 3 y")], "doc_id long, text string")
    found = by_id(licenses.license_notices(docs.select("doc_id", "text").union(extra)), "notices")
    assert {i: [n.license for n in v[0]] for i, v in found.items() if v[0]} == {16: ["MIT"], 90: ["GPL-3.0"]}
    assert (found[16][0][0].start, found[16][0][0].end) == (0, 5)
    assert licenses.license_notices(none).count() == 0


def test_whole_licences_and_versions(spark):
    whole = licenses.whole_texts()
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
              "License as published by the Free Software Foundation; either version {} of the License, or any later version.")
    texts = {name: f"Some words before. {text} {PLAIN}" for name, text in whole.items()}
    rows = [*texts.items(), ("GPL-2.0", header.format("", 2)), ("GPL-3.0", header.format("", 3)), ("AGPL-3.0", header.format("Affero ", 3)),
            ("LGPL-2.1", header.replace("program", "library").format("Lesser ", 2.1))]
    frame = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = by_id(licenses.license_notices(frame), "notices")
    assert [[n.license for n in found[i][0]] for i in range(len(rows))] == [[name] for name, _ in rows]
    for i, text in enumerate(whole.values()):
        assert (found[i][0][0].start, found[i][0][0].end) == (3, 3 + len(re.findall("[a-z0-9]+|[^\\x00-\\x7f]+", lower(text))))


def test_token_files_round_trip(spark, docs, none, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{scratch}/t", path)
    tokenizer, at, want = Tokenizer.from_file(path), 0, []
    for i in sorted([*range(len(TEXTS)), 0]):
        ids = [*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 2]
        want.append((i, at, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))))
        at += len(ids)
    read = token_files.read_token_files(spark, f"{scratch}/t")
    assert sorted(tuple(r) for r in token_files.checksums(read).collect()) == want
    assert [r.doc_id for r in token_files.read_token_files(spark, f"{scratch}/t", [3, 99]).collect()] == [3]


def test_cut_texts_encode_as_whole_ones():
    """Random mixtures of what splits or joins tokens, made up for the test."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    parts = ["a", "Word", "é", "—", ",", ".", "'", "'s", "'ll", "1", "23", " ", " ", "\n", "\n", "\u00a0", "\u3000", "漢", "<|",
             "\t", "’", "_", "\x85", "²", "🙂", "\u0301"]
    chosen = random.Random(5)
    texts = ["", None, " x", "x "] + ["".join(chosen.choices(parts, k=chosen.randint(0, 14))) for _ in range(20_000)]
    want = [[*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    assert encoder.encode(pa.array(texts, pa.string()), 2).to_pylist() == want


def test_language_model_beats_word_counts_on_held_out_texts(spark, none):
    # Two invented languages, so that the words before tell which words may follow.
    words = [[f"{a}{b}" for b in "abcdefgh"] for a in ("x", "y")]
    texts = [(i, " ".join(words[i % 2][hash_ % 8] for hash_ in (i * 7919 + k * k * 31 for k in range(60)))) for i in range(300)]
    frame = spark.createDataFrame([*texts, (300, None), (301, "")], "doc_id long, text string")
    rows = language_model.scored(frame).collect()
    counts = collections.Counter()
    for i, text in [*texts, (300, ""), (301, "")]:
        if zlib.crc32(str(i).encode()) % 7 != 2:
            counts.update([*re.findall(WORD, text), None])
    total = sum(counts.values())
    for r in rows:
        own = [*re.findall(WORD, dict(texts).get(r.doc_id) or ""), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.train_tokens) == (len(own), total) and math.isclose(r.base_score, base, rel_tol=1e-6)
    held = [r for r in rows if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held) + 5 * len(held)
    assert language_model.scored(none).count() == 0


def test_language_model_knows_phrases(spark):
    # Invented words of one ending and equal counts, always in the same pairs; only the words themselves tell which follows.
    chosen = random.Random(3)
    pairs = [(f"a{i}zz", f"b{i}zz") for i in range(150)]
    held = [i for i in range(3000) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    def text(shift):
        return " ".join(f"{pairs[i][0]} {pairs[(i + shift) % 150][1]}" for i in chosen.sample(range(150), 150))
    rows = [(i, text(7 * (i == held[1]))) for i in range(400)]
    score = {r.doc_id: r.score for r in language_model.scored(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert score[held[0]] > score[held[1]] + 150


def test_main_text_of_marked_and_unmarked_pages(spark):
    body = "A long enough sentence that tells something about the matter at hand, with commas. "
    marked = ("<html><head><title>t</title></head><body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>T&eacute;</h1>"
              f"<p>{body}<b>x</b>&nbsp;y<script>z()</script><p>short<div class=ad>{body}</div></article><footer>f</footer>")
    plain = (f"<div class=menu><a href=/>a</a></div><div id=content><h1>Title</h1><p>{body}<br>more<p>{body}</div>"
             f"<div id=comments><p>{body}</p><p>{body}</p></div><form><p>{body}</form>")
    pages = spark.createDataFrame([(i, "u", marked) for i in range(20)] + [(20, None, plain), (21, "u", None), (22, "u", ""), (23, "u", "<<p>&#x;")],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extracted(pages).collect()}
    assert found[0] == f"Té\n{body}x y\nshort"
    assert found[20] == f"Title\n{body}more\n{body.strip()}" and found[21] == found[22] == ""


def test_names_do_not_exclude_articles_or_wrappers(spark):
    body = "A long enough sentence that tells something about the matter at hand, with commas. "
    texts = f"<p>{body}<p>{body}<p>{body}"
    pages = [f'<nav>Home</nav><article class="post category-social">{texts}</article>',
             f'<nav>Home</nav><article class="post has-comments">{texts}<div class=comments><p>{body}</div></article>',
             f'<div class="layout has-sidebar"><div class=menu>Home</div><div>{texts}</div><div id=comments><p>{body}<p>{body}</div></div>']
    frame = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    assert {r.text for r in main_text.extracted(frame).collect()} == {"\n".join([body.strip()] * 3)}
