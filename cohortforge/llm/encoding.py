"""Token ids of texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

# How the vocabulary splits a text before merging: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Encodes texts with tiktoken, which is several times as fast as ``tokenizers`` and gives the same ids.

    tiktoken's splitter gives up on very long runs of white space; such texts go
    through ``tokenizers`` itself. The strings of tokens that the file adds, such as an
    end marker, give those tokens' ids.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        self.vocabulary = vocabulary
        text = json.loads(vocabulary)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in text.get("added_tokens", [])}
        ids = {bytes(byte_of[c] for c in token): i for token, i in text["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ids, special_tokens=special)
        self.size = max([*ids.values(), *special.values()]) + 1

    def __call__(self, text: str | None) -> np.ndarray:
        """The ids of one text; none for a null text."""
        try:
            return self.fast.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:
            return np.array(self._whole().encode(text, add_special_tokens=False).ids, np.uint32)

    def _whole(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.vocabulary)


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of a tokenizer file's text, built once in each Python worker."""
    return Encoder(vocabulary)
