"""Aligned tokens compared with a plain statement over byte ranges."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tagmart.llm import jobs, token_alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def plain_alignment(text, first, second):
    """Both token lists, the groups' text and every linked pair, by comparing byte ranges."""
    if not text:
        return [], [], "", []
    alphabet = token_alignment.byte_level_alphabet()
    ids_a, ids_b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
    bytes_a = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [second.id_to_piece(i)]]
    if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return [], [], "", []

    def ranges(parts):
        ends = [sum(map(len, parts[: k + 1])) for k in range(len(parts))]
        return list(zip([0, *ends], ends))

    own_a, own_b = ranges(bytes_a), ranges(bytes_b)
    links = [(a, b) for a, (s, e) in zip(ids_a, own_a) for b, (t, f) in zip(ids_b, own_b) if s < f and t < e]
    groups, start = [], 0
    for end in sorted({e for _, e in own_a} & {e for _, e in own_b}):
        inside = [",".join(str(i) for i, (s, e) in zip(ids, own) if start <= s and e <= end) for ids, own in ((ids_a, own_a), (ids_b, own_b))]
        groups.append("|".join(inside))
        start = end
    return ids_a, ids_b, ";".join(groups), links


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_documents_match_a_plain_statement(spark, tmp_path, tokenizers, monkeypatch, few):
    monkeypatch.setattr(token_alignment, "FEW_PAIRS", few)
    rng = random.Random(1)
    parts = ["don't", " ", "  ", "\n", "\t", ";\r\n", "\xa0", "é", "12", "--", "<|endoftext|>", "日本", "😀", "Word", "\x1c", "unhappily", "<0x41>", "</s>", " the"]
    texts = [None, "", " ", " \n", "same same", "same same", "a ▁ b", "ends \t", "\x00", "the " * 70]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(250)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(4, "same same", "x"), (None, "no id here", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, pair string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    aligned = [plain_alignment(t, *tokenizers) for _, t, _ in rows]
    counts = Counter(link for *_, links in aligned for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    wanted = [
        (doc_id, len(a), len(b), len(groups.split(";")) if groups else 0, len(links), sum(counts[k] == highest[k[1]] for k in links),
         sum(counts[k] for k in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for (doc_id, _, _), (a, b, groups, links) in zip(rows, aligned)
    ]
    got = jobs.aligned_tokens(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(wanted, key=repr)


def test_pair_scores_over_several_blocks(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", 50)
    monkeypatch.setattr(token_alignment, "GROUP", 4)
    texts = [("one two " * (k % 7 + 1)).strip() for k in range(40)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        first, second = file.read(), tokenizers[1].serialized_model_proto()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    index = token_alignment.index_pairs(docs, first, second)
    assert index.where("block IS NOT NULL").select("block").distinct().count() > 1
    links = [plain_alignment(t, *tokenizers)[3] for t in texts]
    total, documents = Counter(k for own in links for k in own), Counter(k for own in links for k in set(own))
    got = token_alignment.score_pairs(index, tokenizers[1].get_piece_size()).collect()
    assert {(r.token_a, r.token_b): (r.documents, r.links) for r in got} == {k: (documents[k], n) for k, n in total.items()}
    assert token_alignment.align_documents(docs.limit(0), first, second).count() == 0
