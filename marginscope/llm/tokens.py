"""Public byte-level BPE vocabularies, as encoders that live in Spark's Python workers."""

from __future__ import annotations

import base64
import json
import os
from array import array
from functools import lru_cache

import regex

# How the vocabularies split text before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

# The library's own splitter runs out of stack on white space of about a million
# characters.  A run this many steps long shows when every such step is looked at.
SPACE_STEP = 1_000
LONG_SPACE = regex.compile(r"\s{100}")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def rank_encoding(path: str):
    """A tiktoken encoding from a rank file or a tokenizers file; one per worker and file."""
    import tiktoken

    ranks = _tokenizer_ranks(path) if path.endswith(".json") else _file_ranks(path)
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _file_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _tokenizer_ranks(path: str) -> dict[bytes, int]:
    """The ids of a tokenizers file as ranks, if it merges in the order of its ids."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
    merged = [model["vocab"]["".join(pair)] for pair in pairs]
    if merged != sorted(merged):
        raise ValueError(f"{path} does not merge in the order of its ids")
    # Bytes are written as printable characters: those that are printable in
    # Latin-1 as they are, the others in order from U+0100.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    meant = {chr(byte): byte for byte in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    return {bytes(meant[c] for c in token): rank for token, rank in model["vocab"].items()}


def encode_text(path: str, text: str | None) -> bytes:
    """The text's ids as unsigned 32-bit integers; a null text has none.

    Special tokens in the text are ordinary text.
    """
    encoding = rank_encoding(path)
    if not text:
        return b""
    if LONG_SPACE.search(text[::SPACE_STEP]):
        pieces = (match.group() for match in regex.finditer(SPLIT_PATTERN, text))
        return b"".join(array("I", encoding._encode_single_piece(piece)).tobytes() for piece in pieces)
    return array("I", encoding.encode_ordinary(text)).tobytes()
