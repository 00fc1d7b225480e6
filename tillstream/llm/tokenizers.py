"""Reading public tokenizer files."""

from __future__ import annotations

import base64
import os
from pathlib import Path

#: How byte-level tokenizers split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer's file in `folder`, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def token_ranks(content: bytes) -> dict[bytes, int]:
    """The byte string of each token and its id, from a file of ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}
