"""Exact token counts for whole texts under a SentencePiece model, without keeping any token ids."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of text encoded in one call.
BATCH_CHARACTERS = 1 << 20
#: Longer texts are encoded in pieces of about this many characters.
PIECE_CHARACTERS = 1 << 14
_SPACE = "▁"
#: A character that is no space, before a space that something follows.
_CUT = re.compile(f"[^ {_SPACE}](?= .)", re.DOTALL)


@lru_cache(maxsize=2)
def _processor(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, bool]:
    """The model, and whether a text may be cut where a space follows another character.

    It may if no token holds a space after another character, as merges then never reach across the cut, and if the
    model puts back the space that the cut takes.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    whole = [processor.encode(text) for text in ("a b", "a  b")]
    cut = [processor.encode("a") + processor.encode(text) for text in ("b", " b")]
    return processor, whole == cut and not any(_SPACE in piece.lstrip(_SPACE) for piece in pieces)


def split_text(text: str, size: int = PIECE_CHARACTERS) -> list[str]:
    """Cuts a long text at single spaces, which it leaves out; the pieces have as many tokens as the text."""
    pieces, start = [], 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        pieces.append(text[start : cut.end()])
        start = cut.end() + 1
    return [*pieces, text[start:]]


def count_batch(model: bytes, texts: list[str | None]) -> np.ndarray:
    """Token counts of one batch. Calls to the encoder take pieces of about the same total length."""
    processor, may_cut = _processor(model)
    counts = np.zeros(len(texts), dtype=np.int64)
    pieces: list[str] = []
    owners: list[int] = []
    waiting = 0

    def encode() -> None:
        lengths = [len(ids) for ids in processor.encode(pieces, num_threads=1)]
        np.add.at(counts, owners, lengths)
        pieces.clear()
        owners.clear()

    for owner, text in enumerate(texts):
        for piece in split_text(text) if text and may_cut else [text or ""]:
            pieces.append(piece)
            owners.append(owner)
            waiting += len(piece)
            if waiting >= BATCH_CHARACTERS:
                encode()
                waiting = 0
    if pieces:
        encode()
    return counts


def token_count(text: Column | str, model: bytes) -> Column:
    """The number of tokens of a whole text, without begin and end tokens. Null counts as empty and has none."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(count_batch(model, texts.to_pylist()))

    return count(F.col(text).cast("string") if isinstance(text, str) else text.cast("string"))
