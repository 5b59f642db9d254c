"""Vocabulary files of public tokenizers, read once on the driver and broadcast to the tasks."""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass


def tokenizer_file(path: str | None, name: str) -> bytes:
    """Contents of a tokenizer's file (a few MB); without a path, ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable characters of Latin-1 stand
    for themselves, and the other bytes take the characters from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass
class ByteLevelVocabulary:
    """Tokens by id, merges in order of rank, and strings that are always one token."""

    tokens: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    added: dict[bytes, int]

    @classmethod
    def read(cls, content: bytes) -> ByteLevelVocabulary:
        """From a ``tokenizer.json`` with a plain byte-level BPE model; settings that would change the tokens of
        a text in other ways are refused."""
        file = json.loads(content)
        model, before = file["model"], file["pre_tokenizer"]
        plain = (model["type"] == "BPE" and not model.get("dropout") and not model.get("ignore_merges")
                 and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix")
                 and file.get("normalizer") is None and before["type"] == "ByteLevel" and before["use_regex"]
                 and not before["add_prefix_space"]
                 and not any(a["single_word"] or a["lstrip"] or a["rstrip"] for a in file["added_tokens"]))
        if not plain:
            raise ValueError("only byte-level BPE without a normalizer, prefixes, suffixes or dropout is supported")
        symbols = byte_symbols()
        added = {a["content"].encode(): a["id"] for a in file["added_tokens"]}
        as_bytes = lambda token: bytes(map(symbols.__getitem__, token))
        tokens = {as_bytes(token): i for token, i in model["vocab"].items() if i not in added.values()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        return cls(tokens, [(as_bytes(a), as_bytes(b)) for a, b in pairs], added)

    def ranks(self) -> bytes:
        """The tokens as a rank file: lines of a base64 token and its id."""
        return b"\n".join(b"%s %d" % (base64.b64encode(token), i) for token, i in self.tokens.items())
