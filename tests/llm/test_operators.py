"""The text operators on small made-up rows, compared with brute force, exact round trips or known answers."""

import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tagmart.llm import (byte_bpe, decontamination, line_dedup, main_text, near_duplicates, quality_model,
                         quality_rules, sharding)
from tagmart.operators.graph import connected_components

SYLLABLES = ["ka", "lo", "mi", "ter", "van", "su", "rel", "on", "pi", "dra"]


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n))


def table(spark, texts, **more):
    """Documents with a column whose name clashes with the operators' own."""
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string")


ODD = [None, "", " \n\t ", "one", "same same", "same same", "é ü 日本 😀 \x00 #|&", "long " * 50_000]


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(2)
    base = prose(rng, 400)
    near = [base.replace(w, w.upper() + "x", 1) for w in base.split()[::9]]
    texts = [*ODD, base, *near, *(prose(rng, 30) for _ in range(20))]
    prints = [plain_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicates.group_near_duplicates(table(spark, texts)).collect()
    assert {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got} == set(zip(range(len(texts)), prints, group))
    kept = near_duplicates.keep_one_per_group(table(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(group) and kept.columns == ["doc_id", "text", "shard"]


@pytest.mark.parametrize("max_bits", [1, 3])
def test_dense_lists_connect_like_all_pairs(max_bits):
    rng = np.random.default_rng(3)
    values = np.unique(rng.integers(0, 1 << 12, 900).astype(np.uint64))
    links = near_duplicates._connect(values, 0xFFFFFF, max_bits)
    root = {int(v): int(v) for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        root[find(int(b))] = find(int(a))
    assert len(links) < len(values)
    for i, v in enumerate(values):
        for w in values[i:][np.bitwise_count(values[i:] ^ v) <= max_bits]:
            assert find(int(v)) == find(int(w))


def test_tokens_equal_the_reference_encoder(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    model = byte_bpe.build_model(ranks)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    parts = ["don't", " ", "  ", "\n", " ", "é", "12", "--", "<|endoftext|>", "日本", "😀", "word", "\x1c"]
    texts = [*ODD, *("".join(rng.choices(parts, k=12)) for _ in range(300))]
    rows = table(spark, texts).withColumn("ids", byte_bpe.encode_text(F.col("text"), model))
    for r in rows.withColumn("back", byte_bpe.decode_ids(F.col("ids"), model)).collect():
        assert r.ids == plain.encode_ordinary(r.text or "") and bytes(r.back) == (r.text or "").encode()


def test_remembered_tokens_are_bounded_without_spaces():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coder = byte_bpe.Coder(byte_bpe.build_model(ranks), byte_bpe.SPLIT_PATTERN, memory=100_000)
    rng = random.Random(5)
    for _ in range(60):
        coder.encode(["-".join("".join(rng.choices(SYLLABLES, k=4)) for _ in range(100)) for _ in range(4)])
        assert coder.held == sum(byte_bpe.ENTRY + len(k) + len(v or b"") for own in (coder.parts, coder.words) for k, v in own.items()) < 400_000


@pytest.mark.parametrize("rows", [0, 1, 7, 103])
def test_shards_are_even_and_reproducible(spark, rows):
    docs = table(spark, [str(i % 5) for i in range(rows)])
    got = {r.doc_id: (r.shard, r.slot) for r in sharding.shard_rows(docs, 4, ["doc_id"]).collect()}
    again = {r.doc_id: (r.shard, r.slot) for r in sharding.shard_rows(docs.repartition(5), 4, ["doc_id"]).collect()}
    assert got == again and sorted(got.values()) == sorted((i % 4, i // 4) for i in range(rows))


def test_repeated_lines_keep_their_first_place(spark):
    rng = random.Random(5)
    line = prose(rng, 60)
    edited = line.replace(line.split()[30], line.split()[30] + "s")
    far = prose(rng, 60)
    docs = table(spark, [f"{line}\nshort line\n{far}", f"new {far} start\n{line.upper()}", "short line", None, "", edited])
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, removed="gone").collect()}
    assert got[0].text == f"{line}\nshort line\n{far}" and line.upper() not in got[1].text
    assert got[2].text == "short line" and got[3].text is None and got[4].text == "" and got[0].shard == "x"
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(15)
    lines = []
    for n in [*range(6, 30), 45, 60] * 2:
        words = prose(rng, n).split()
        lines.append(" ".join(words))
        words[rng.randrange(n)] = "changed"
        lines.append(" ".join(words))
    for _ in range(30):  # table rows whose bars outnumber their other words
        cells = prose(rng, 6).split()
        lines += [f"| {' | | '.join(cells)} | |", f"| {' | | '.join([*cells[:5], cells[5][:-1]])} | |"]
    rng.shuffle(lines)
    docs = table(spark, lines)
    a, b = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), docs.select(F.col("doc_id").alias("b"), F.col("text").alias("y"))
    close = a.crossJoin(b).where("a < b AND levenshtein(x, y) <= floor(greatest(length(x), length(y)) * 0.2)")
    groups = connected_components(close).where("node != root")
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == {r.node for r in groups.collect()}


def test_edits_between_lines_match_the_plain_distance(monkeypatch):
    rng = random.Random(31)
    for stretch in (1, 4, 256):
        monkeypatch.setattr(line_dedup, "STRETCH", stretch)
        for _ in range(300):
            a, b = (" ".join(rng.choices(["a", "bb", "cab", "dé", ""], k=rng.randrange(12))) for _ in "ab")
            row = list(range(len(b) + 1))
            for i, c in enumerate(a, 1):
                before, row = row, [i]
                for j, d in enumerate(b):
                    row.append(min(before[j + 1] + 1, row[j] + 1, before[j] + (c != d)))
            assert line_dedup.letter_edits(a, b) == row[-1] <= line_dedup.most_edits(a, b) and line_dedup.most_edits(a, a) == 0


def test_unconnected_lines_meet_in_one_order(spark, monkeypatch):
    shared = spark.createDataFrame([(7, k, 500, 1, 500) for k in range(1, 9)], "key long, line long, size int, lead long, lead_size int")
    roots = spark.createDataFrame([(k, 1) for k in range(1, 5)], "node long, root long")
    monkeypatch.setattr(type(shared), "distinct", lambda df: df)
    pairs = [(r.a, r.b) for r in line_dedup.unconnected_pairs(shared, roots).collect()]
    assert sorted(pairs) == [(a, b) for a in range(2, 9) for b in range(max(a + 1, 5), 9)]


def test_short_lines_go_where_asked(spark):
    docs = table(spark, ["Menu\nHome", "menu\nAbout", None])
    assert {(r.doc_id, r.line_no) for r in line_dedup.repeated_lines(docs, min_words=1).collect()} == {(1, 0)}
    assert line_dedup.repeated_lines(docs).count() == 0


def test_lines_that_share_a_phrase_do_not_meet(spark):
    rng = random.Random(21)
    texts = [f"{prose(rng, 5)} in the middle of {prose(rng, 5)}" for _ in range(1500)]
    plain = table(spark, texts).select(F.col("text").alias("plain"), F.xxhash64("text").alias("line"), F.lit(1).alias("check"))
    assert line_dedup.shared_keys(line_dedup.block_keys(plain)).count() < 300


def test_leaks_are_found_despite_edits(spark):
    rng = random.Random(6)
    items = [prose(rng, n) for n in (20, 35, 90)]
    hosts = [prose(rng, 200) for _ in range(4)]
    edited = items[1].replace("ka", "ke", 3)
    docs = table(spark, [hosts[0] + " " + items[0].upper(), f"{hosts[1]}\n{edited} {hosts[2]}", hosts[3], *ODD])
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()} == {(0, 0), (1, 1)}
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0
    assert decontamination.drop_leaks(docs, bench).count() == docs.count() - 2


def test_quotes_from_anywhere_in_an_item_are_leaks(spark):
    rng = random.Random(16)
    long, short = prose(rng, 80)[:394], prose(rng, 40)[:190]
    quotes = [long[50:250], *(long[s : s + 150] for s in range(0, 245, 7)), short[20:170]]
    docs = table(spark, [f"{prose(rng, 50)}{q}{prose(rng, 50)}" for q in quotes] + [prose(rng, 200)])
    found = decontamination.find_leaks(docs, spark.createDataFrame([(0, long), (1, short)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, int(i == len(quotes) - 1)) for i in range(len(quotes))}


def plain_repeats(words):
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


def test_measures_match_plain_counts(spark):
    rng = random.Random(8)
    texts = ["\n".join(" ".join(rng.choices("ab", k=rng.randint(0, 14))) for _ in range(4)) for _ in range(40)]
    ledger = quality_rules.build_ledger(table(spark, [*texts, *ODD[:-1]]))
    for r in ledger.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        m = r.ledger
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), plain_repeats(words))
        assert m.n_dup_lines == len(lines) - len(set(lines)) and bool(m.failed & 1) == (len(words) < 20)
    assert {r.rule for r in quality_rules.ablate_rules(ledger, "base").collect()} == {"few_words", "repeated_windows"}


def test_main_text_leaves_out_the_rest():
    page = """<body class="has-sidebar"><div id="top"><ul><li><a href=/>Home</a></li></ul></div><div><h1>A title</h1>
        <p>Some text &amp; <b>more</b><br>of&nbsp;it.</p><div class="ad-box">Buy now</div><p>The end of the story.</p></div>
        <section id="comments"><p>I disagree with all of this, as I always do</p></section><footer>Imprint</footer></body>"""
    assert main_text.extract(page, main_text.DEFAULT) == "A title\n\nSome text & more of it.\n\nThe end of the story."
    assert [main_text.extract(x, main_text.DEFAULT) for x in (None, "", "<p>", "<p>one")] == ["", "", "", "one"]


def test_quality_reads_words_to_their_end():
    rng = random.Random(18)
    # Invented texts without spaces: the poor ones differ only after the first hundred letters.
    texts = [prose(rng, 60).replace(" ", "") for _ in range(400)]
    labels = [i % 2 for i in range(400)]
    texts = [t if good else t[:100] + t[100:].replace("a", "#") for t, good in zip(texts, labels)]
    quality = quality_model.Scorer(quality_model.QualityModel.fit(texts[:300], labels[:300]))
    assert sum((quality.score(t.encode()) > 0.5) == good for t, good in zip(texts[300:], labels[300:])) >= 97
    word = prose(rng, 9000).replace(" ", "").encode()
    assert sum(map(len, quality_model.word_buckets(word))) == 1 + sum(len(word) + 3 - n for n in quality_model.SIZES)


def test_main_text_keeps_article_sections_whatever_their_ids(spark):
    page = (
        '<body><nav id="menu">Home of things</nav><article><h1>On search</h1><h2 id="related-work">Related work</h2>'
        '<section id="search-methods"><p>Methods of search in short.</p></section><section id="social-impact"><p>What it does to people.</p></section>'
        '<div id="share">Share this now</div><div class="related">Read more here</div><section id="comments"><p>First reader writes.</p></section></article></body>'
    )
    want = "On search\n\nRelated work\n\nMethods of search in short.\n\nWhat it does to people."
    assert main_text.extract(page, main_text.DEFAULT) == want
    long = "<article>" + "<h2 id='notice'>A title</h2><p>Some text.</p>" * 50_000 + "</article>"
    assert main_text.extract(long, main_text.DEFAULT).count("\n\n") == 99_999
    pages = spark.createDataFrame([(page.replace("Home", f"Home {i}"),) for i in range(400)] + [(None,), ("",)], "html string")
    assert main_text.fit_costs(pages, rows=20).costs.keys() == main_text.fit_costs(pages).costs.keys()
    assert main_text.fit_costs(pages.limit(0)) == main_text.DEFAULT


def test_decoding_does_not_run_beside_encoding(spark, capsys):
    tokens = corpus_pipeline.tokenise(spark, table(spark, ["two words", None]), "")
    tokens.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [r.restored for r in tokens.collect()] == [True, True]
