"""Byte-level BPE token ids of whole texts, from a public vocabulary file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary's pre-tokenizer splits text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_alphabet() -> dict[str, int]:
    """Printable stand-ins of a byte-level vocabulary: visible Latin-1 bytes stand for themselves."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairTokenizer:
    """Encodes texts with a byte-level BPE vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        sizes = {i: len(t) for t, i in ranks.items()} | {i: len(t.encode()) for t, i in special.items()}
        #: Bytes of text that each id stands for.
        self.widths = np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)], dtype=np.int64)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text as unsigned 32-bit integers."""
        return self._bpe.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> BytePairTokenizer:
    """One tokenizer for each Python worker and vocabulary."""
    return BytePairTokenizer(path)
