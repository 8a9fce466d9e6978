"""Token ids of texts for vocabularies that mark the ends of words, each different word encoded once.

The tokenizer drops white space and joins nothing across it, so a text's ids are its words' ids in order. New words are
encoded together. The tokenizer's own pattern tells how many pre-tokens each has, and the tokens that end a pre-token tell
the words' ids apart.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import accumulate, chain
from unicodedata import is_normalized

import numpy as np
import regex
from tokenizers import Tokenizer

#: Bytes that a worker remembers, what a word takes besides its characters and ids, and words encoded together.
MEMORY = 256 << 20
ENTRY = 180
TOGETHER = 2_000


class WordCoder:
    """Encodes texts with a tokenizer given as the content of its JSON file."""

    def __init__(self, tokenizer: str, memory: int = MEMORY):
        settings = json.loads(tokenizer)
        end = settings["model"]["end_of_word_suffix"]
        patterns = [p["pattern"]["Regex"] for p in settings["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if not end or len(patterns) != 1:
            raise ValueError("the tokenizer must mark word ends and split texts by one pattern")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.split = regex.compile(patterns[0]).findall
        self.ends_word = np.array([str(self.tokenizer.id_to_token(i)).endswith(end) for i in range(self.tokenizer.get_vocab_size())])
        self.memory, self.held = memory, 0
        self.words: dict[str, bytes] = {"": b""}

    def _normal(self, text: str) -> str:
        # Composed text only needs lower case. A capital sigma's depends on its place in Python, but not in the tokenizer.
        if text.isascii() or "\u03a3" not in text and is_normalized("NFC", text):
            return text.lower()
        return self.tokenizer.normalizer.normalize_str(text)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Each word's packed ids."""
        parts = [self.split(w) for w in words]
        joined = self.tokenizer.encode_batch_fast([" ".join(chain.from_iterable(parts))], add_special_tokens=False)[0]
        ids = np.array(joined.ids, np.int32)
        ends = np.concatenate([[0], 4 * np.flatnonzero(self.ends_word[ids]) + 4]) if len(ids) else np.zeros(1, int)
        bounds = [0, *accumulate(map(len, parts))]
        if bounds[-1] != len(ends) - 1:
            # The tokenizer's own regular expressions see a rare character differently.
            return [np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, np.int32).tobytes() for w in words]
        packed, bounds = ids.tobytes(), ends[bounds].tolist()
        return [packed[a:b] for a, b in zip(bounds, bounds[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers. What is remembered of earlier calls is bounded by ``memory``."""
        if self.held > self.memory:
            self.words, self.held = {"": b""}, 0
        split = [self._normal(t).replace("\n", " ").split(" ") for t in texts]
        new = list(set().union(*split).difference(self.words))
        for k in range(0, len(new), TOGETHER):
            some = new[k : k + TOGETHER]
            ids = self._encode_words(some)
            self.words.update(zip(some, ids))
            self.held += sum(map(len, ids)) + sum(map(len, some)) + ENTRY * len(some)
        return [b"".join(map(self.words.__getitem__, own)) for own in split]


@lru_cache(maxsize=1)
def word_coder(tokenizer: str) -> WordCoder:
    return WordCoder(tokenizer)
