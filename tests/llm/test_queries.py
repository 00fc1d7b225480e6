"""Columns that the corpus jobs derive from their operators, on a small made-up folder of tables."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest

from tillstream.llm import queries

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")

PASSAGE = "a passage that is long enough to count as repeated, since it has more than a hundred bytes in all of its words. "
# The key is invented for this test.
TEXTS = [None, "", PASSAGE, "First. " + PASSAGE, PASSAGE.upper(), "word " * 5000, "password = abcdefghijkl123 and ééé"]


@pytest.fixture(scope="module")
def folder(spark):
    from tillstream.session import new_state_dir

    path = new_state_dir(spark, "corpus-test")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    vectors = [(i, [i / 7, 0.5, -i / 3, 1.0], i % 2 or None) for i in range(30)] + [(90, None, 1)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def _by_id(rows):
    found = {row[0]: row for row in rows.collect()}
    assert sorted(found) == list(range(len(TEXTS)))
    return found


def _sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_counts_and_limit(spark, folder):
    found = _by_id(queries.count_tokens(spark, folder))
    assert [found[i].n_bytes for i in found] == [len((TEXTS[i] or "").encode()) for i in found]
    assert {i for i in found if found[i].over_limit} == {5}


def test_decoded_digest_is_that_of_the_text(spark, folder):
    found = _by_id(queries.encode_and_decode(spark, folder))
    assert all(row.decoded_sha256 == _sha(TEXTS[i] or "") for i, row in found.items())


def test_checksums_of_sharded_texts(spark, folder):
    found = _by_id(queries.shard_documents(spark, folder))
    assert all((row.text_crc32, row.size) == (zlib.crc32((TEXTS[i] or "").encode()), len((TEXTS[i] or "").encode()) + 1) for i, row in found.items())


def test_kept_duplicates(spark, folder):
    found = _by_id(queries.find_exact_duplicates(spark, folder))
    assert {i for i in found if found[i].kept} == {1, 3, 4, 5, 6}
    assert found[2].text_sha256 == found[4].text_sha256 == _sha(PASSAGE)


def test_digest_of_found_secrets(spark, folder):
    found = _by_id(queries.find_secrets(spark, folder))
    assert (found[6].n_assign, found[6].base_sha256) == (1, _sha("assign:0:26"))
    assert found[0].base_sha256 == _sha("")


def test_bytes_kept_and_removed(spark, folder):
    found = _by_id(queries.remove_repeated_passages(spark, folder))
    assert tuple(found[3])[1:] == (len(PASSAGE) + 7, len(PASSAGE), 1, _sha("First. "))
    assert tuple(found[2])[1:] == (len(PASSAGE), 0, 0, _sha(PASSAGE))
    assert tuple(found[5])[1:4] == (25000, 24995, 1)
    assert tuple(found[0])[1:] == (0, 0, 0, _sha(""))


def test_digest_of_aligned_groups(spark, folder):
    found = _by_id(queries.align_documents(spark, folder))
    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "")
    assert len(found[2].groups_sha256) == 64 and found[2].n_links == found[2].n_a + found[2].n_b - found[2].n_groups


def test_errors_by_label(spark, folder):
    found = queries.compress_embeddings(spark, folder).collect()
    assert len(found) == 30 and len({row.codebooks_sha256 for row in found}) == 1
    for odd in (0, 1):
        own = [row for row in found if row.vec_id % 2 == odd]
        assert {row.label_error for row in own} == {sum(row.error for row in own)}
