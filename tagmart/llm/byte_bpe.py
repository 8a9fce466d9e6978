"""Byte-level BPE token ids for whole texts, and the way back.

The vocabulary (tokens with merge ranks) becomes a sentencepiece BPE model written directly, without training: each
byte stands for one character, each token for one piece, and a piece scores its negative rank, so the best-scored
merge is the lowest-ranked one. Normalisation is off. Texts are split into pre-tokens by the vocabulary's pattern and
each pre-token is encoded alone. Decoding looks up each id's bytes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: One character per byte, none of them white space or otherwise special to sentencepiece.
BYTE_CHARS = [chr(0x100 + b) for b in range(256)]
TO_CHARS = {b: c for b, c in enumerate(BYTE_CHARS)}
#: Bytes of words and ids that a worker remembers before it starts afresh, what an entry takes besides its own
#: characters and ids, and texts encoded together.
MEMORY = 48 << 20
ENTRY = 200
GROUP = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens and ranks of a ``.tiktoken`` file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks (which must run from 0 without gaps)."""
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    model = model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=token.decode("latin-1").translate(TO_CHARS), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Coder:
    """Encodes and decodes with one model, remembering the ids of the pre-tokens and words it has seen.

    A single space between two other characters always starts a pre-token, so a text falls into words there, and each
    word's ids hold wherever it stands. Texts with other white space around a space are split as a whole.
    """

    def __init__(self, model: bytes, pattern: str, memory: int = MEMORY):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size() - 1)]
        self.tokens = [bytes(ord(c) - 0x100 for c in name) for name in names]
        self.whole = {name: array("i", [i]).tobytes() for i, name in enumerate(names)}
        self.split = regex.compile(pattern).findall
        self.parts: dict[str, bytes] = {}
        self.words: dict[str, bytes | None] = {}
        self.memory, self.held = memory, 0

    def encode_parts(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers, pre-token by pre-token."""
        parts = [self.split(t) for t in texts]
        new = list({p for own in parts for p in own}.difference(self.parts))
        mapped = [p.encode().decode("latin-1").translate(TO_CHARS) for p in new]
        for part, name, ids in zip(new, mapped, self.pieces.encode(mapped, num_threads=1)):
            packed = self.parts[part] = self.whole.get(name) or array("i", ids).tobytes()
            self.held += ENTRY + len(part) + len(packed)
        return [b"".join(map(self.parts.__getitem__, own)) for own in parts]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers."""
        words = self.words
        if self.held > self.memory:
            words.clear()
            self.parts.clear()
            self.held = 0
        split = [t.split(" ") for t in texts]
        new = list({w for own in split for w in own[1:]}.difference(words))
        usable = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        words.update(dict.fromkeys(new))
        words.update(zip(usable, self.encode_parts([f" {w}" for w in usable])))
        self.held += sum(ENTRY + len(w) + len(words[w] or b"") for w in new)
        packed = []
        for text, own, first in zip(texts, split, self.encode_parts([own[0] for own in split])):
            rest = [words[w] for w in own[1:]]
            apart = None not in rest and own[0] and not own[0][-1].isspace()
            packed.append(first + b"".join(rest) if apart or not rest else self.encode_parts([text])[0])
        return packed

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _coder(model: bytes, pattern: str) -> Coder:
    return Coder(model, pattern)


def encode_text(text: Column, model: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids of a text column as ``array<int>``; a null text has none, like an empty one."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(model, pattern)
        for texts in batches:
            for k in range(0, len(texts), GROUP):  # only one group's texts and ids are held
                packed = coder.encode([t or "" for t in texts.slice(k, GROUP).to_pylist()])
                offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return F.arrow_udf(encode, "array<int>")(text)


def decode_ids(ids: Column, model: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that token ids stand for; null for null."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(model, pattern)
        for lists in batches:
            flat, edges, known = lists.values.to_numpy(), lists.offsets.to_numpy(), lists.is_valid().to_pylist()
            for k in range(0, len(lists), GROUP):  # only one text's ids become Python objects, and one group's bytes are held
                rows = zip(known[k : k + GROUP], edges[k:], edges[k + 1 :])
                yield pa.array([coder.decode(flat[a:b].tolist()) if given else None for given, a, b in rows], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)
