"""Packing compared with exhaustive search, and its pieces with the tokenizer's own ids."""

import os
import random
import zlib
from array import array
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from tagmart.llm import jobs, packing
from tagmart.llm.word_tokens import WordCoder


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def fewest_bins(lengths, capacity):
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for b in {room: k for k, room in enumerate(bins) if room >= lengths[i]}.values():
            place(i + 1, [r - lengths[i] * (k == b) for k, r in enumerate(bins)])
        place(i + 1, [*bins, capacity - lengths[i]])

    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best


def check_plan(plan, counts, capacity):
    packed = Counter()
    for times, filling in plan:
        assert times > 0 and sum(length * n for length, n in filling) <= capacity
        for length, n in filling:
            packed[length] += times * n
    assert packed == Counter(counts)
    return sum(times for times, _ in plan)


def test_small_packings_are_optimal():
    rng = random.Random(1)
    for case in range(150):
        capacity = rng.choice([10, 17, 30])
        lengths = [rng.randint(1 + case % 3 * capacity // 6, capacity) for _ in range(rng.randint(0, 9))]
        used = check_plan(packing.plan_packing(Counter(lengths), capacity), Counter(lengths), capacity)
        assert packing.least_sequences(Counter(lengths), capacity) <= fewest_bins(lengths, capacity) == used


def test_many_pieces_of_few_lengths_take_few_steps():
    counts = {length: 10**9 + length for length in range(1, 400)}
    plan = packing.plan_packing(counts, 4096)
    assert check_plan(plan, counts, 4096) == packing.least_sequences(counts, 4096) and len(plan) < 5_000
    with pytest.raises(ValueError):
        packing.plan_packing({5000: 1}, 4096)


def test_word_ids_equal_the_tokenizer(tokenizer_json):
    rng = random.Random(2)
    plain = Tokenizer.from_str(tokenizer_json)
    plain.encode_special_tokens = True
    coder = WordCoder(tokenizer_json, memory=20_000)
    parts = ["don't", " ", "  ", "\n", "\xa0", "é", "12", "--", "<|endoftext|>", "日本", "😀", "Word", "\x1c", "\x85", "J̌", "ΑΣ", "'s", "'", "(", "\r\n"]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(2_000)]
    for k in range(0, len(texts), 50):
        for text, ids in zip(texts[k : k + 50], coder.encode(texts[k : k + 50])):
            assert array("i", ids).tolist() == plain.encode(text, add_special_tokens=False).ids
        assert coder.held < 60_000


def test_pieces_of_documents_fill_sequences(spark, tmp_path, tokenizer_json):
    rng = random.Random(3)
    texts = [None, "", " \n", "same same", "same same", "é 日本 😀", "word " * 700] + [" ".join(rng.choices(["one", "Two", "three!"], k=rng.randint(1, 90))) for _ in range(120)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "same same", "x"), (None, "no id here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.packed_sequences(spark, str(tmp_path), capacity=100).collect()
    plain = Tokenizer.from_str(tokenizer_json)
    wanted = Counter()
    for doc_id, text, _ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 100)):
            own = ids[at : at + 100]
            wanted[doc_id, piece, at, len(own), zlib.crc32(array("I", own).tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in got) == wanted
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 100
    assert len(sequences) == packing.least_sequences(Counter(r.length for r in got), 100)
    assert packing.pack_documents(docs.limit(0), tokenizer_json, 1).count() == 0
