"""The vocabulary of a byte-level BPE tokenizer file, and a fast encoder for it."""

from __future__ import annotations

import json
from functools import cache

import tiktoken

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the tokenizer's file: itself if it has a shape, else the next one from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@cache
def read_byte_vocabulary(file: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The file's tokens as bytes and its special tokens, each with their ids."""
    with open(file, encoding="utf-8") as f:
        content = json.load(f)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    letters = byte_letters()
    return {bytes(letters[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}, special


@cache
def byte_encoding(file: str) -> tiktoken.Encoding:
    """An encoder with the ids of the tokenizer in `file`, whose ids must follow the order of its merges."""
    ranks, special = read_byte_vocabulary(file)
    return tiktoken.Encoding(file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
