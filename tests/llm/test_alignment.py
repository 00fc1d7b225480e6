"""Aligned tokens against all pairs of tokens as the tokenizer libraries give them, on small made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillstream.llm import alignment
from tillstream.llm.tokenizers import tokenizer_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


def _texts() -> list[str | None]:
    random.seed(6)
    words = ["alpha", "Beta", "çédille", "don't", "日本語", "x1y2", "!!", " ", "12", "naïve", "🙂", "<|endoftext|>", "</s>", "\n"]
    return [None, "", " ", "a  b ", "one two", "one two", " ".join(random.choices(words, k=3000)), *[" ".join(random.choices(words, k=12)) for _ in range(40)], "ﬁ ½ ①", "x" * 5000, "\t\n tail "]


def _tokens():
    """For each side a function from a text to (id, bytes) of its tokens."""
    first = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    order = shown + [b for b in range(256) if b not in shown]
    as_byte = {chr(b if i < len(shown) else 256 + i - len(shown)): b for i, b in enumerate(order)}
    entry = lambda token: bytes(as_byte[c] for c in token)
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    return (
        lambda text: [(i, entry(first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids],
        lambda text: [(i, piece(i)) for i in second.encode(text)],
    )


def _ranges(tokens):
    out, start = [], 0
    for i, data in tokens:
        out.append((i, start, start + len(data)))
        start += len(data)
    return out


def _expected(texts):
    encode_a, encode_b = _tokens()
    rows, links = [], []
    for text in texts:
        a, b = (encode_a(text), encode_b(text)) if text else ([], [])
        if any(b"".join(data for _, data in side) != (" " + (text or "")).encode() for side in (a, b)):
            a, b = [], []
        a, b = _ranges(a), _ranges(b)
        links.append([(x, y) for x, s, e in a for y, t, f in b if s < f and t < e] if len(a) < 400 else _near(a, b))
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[",".join(str(i) for i, _, e in side if begin < e <= end) for side in (a, b)] for begin, end in zip([0, *ends], ends)]
        rows.append([len(a), len(b), len(ends), len(links[-1]), ";".join("|".join(group) for group in groups)])
    counts = Counter(pair for linked in links for pair in set(linked))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(*row[:4], sum(counts[p] == best[p[0]] for p in linked), sum(counts[p] for p in linked), row[4]) for row, linked in zip(rows, links)]


def _near(a, b):
    """The same links for a long text, looking only at tokens not far from each other in number."""
    found, first = [], 0
    for x, s, e in a:
        while b[first][2] <= s:
            first += 1
        i = first
        while i < len(b) and b[i][1] < e:
            found.append((x, b[i][0]))
            i += 1
    return found


def test_alignment_equals_all_pairs(spark, monkeypatch):
    texts = _texts()
    monkeypatch.setattr(alignment, "SLICE_BYTES", 300)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 1000)
    documents = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], "doc_id long, text string, pair int, block string").repartition(3)
    rows = alignment.align_tokenizers(documents, alignment.byte_level_ranks(tokenizer_file("byte_bpe_50k.json")), tokenizer_file("piece_bpe_32k.model")).collect()
    found = {row.doc_id: tuple(row)[1:] for row in rows}
    assert len(rows) == len(texts)
    for i, row in enumerate(_expected(texts)):
        assert found[i] == row, texts[i] and texts[i][:50]


def test_no_documents_have_no_alignment(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    found = alignment.align_tokenizers(documents, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    assert found.collect() == []
