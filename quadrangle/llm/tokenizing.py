"""Byte-level BPE encoding from a vocabulary file of the ``tokenizers`` library.

The ids are those that the library gives with ``add_special_tokens=False``; the merges run
in ``tiktoken``, which needs about a quarter of the time.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How this kind of vocabulary splits a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def byte_encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level vocabulary file, made once per process."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    symbols, special = byte_symbols(), {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


@lru_cache(maxsize=4)
def library_tokenizer(path: str) -> Tokenizer:
    """The vocabulary file's own tokenizer, loaded once per process."""
    return Tokenizer.from_file(path)


def encode(path: str, text: str | None) -> np.ndarray:
    """The ids of one text as unsigned 32-bit integers; NULL counts as empty."""
    try:
        return byte_encoder(path).encode_to_numpy(text or "", allowed_special="all", disallowed_special=())
    except ValueError:  # millions of blanks in a row exhaust the stack of its pattern matching
        return np.array(library_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)
