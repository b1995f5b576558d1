"""Byte-level token vocabularies, read from the JSON files of public tokenizers."""

from __future__ import annotations

import json
import os
from functools import lru_cache


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(1)
def letters_of_bytes() -> dict[str, int]:
    """These files write each byte as one printable letter: itself, or the next free one from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(token: str) -> bytes:
    return bytes(map(letters_of_bytes().__getitem__, token))


def parse_tokens(source: str) -> dict[bytes, int]:
    """Bytes and id of every ordinary token."""
    parsed = json.loads(source)
    special = {t["content"] for t in parsed["added_tokens"]}
    return {token_bytes(t): i for t, i in parsed["model"]["vocab"].items() if t not in special}
