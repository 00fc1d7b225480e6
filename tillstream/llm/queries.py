"""Corpus jobs over a folder of tables: each reads <folder>/<table>.parquet whole and returns one DataFrame."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import alignment, exact_duplicates, packing, repeated_passages, secrets, sharding, shingle_join, token_counts, toxicity, training_order, vector_codes, vector_search
from tillstream.llm.byte_pairs import decode_tokens, encode_texts
from tillstream.llm.tokenizers import tokenizer_file
from tillstream.session import state_root

PIECES, RANKS, BYTE_LEVEL = "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"
#: The id after the last rank of RANKS, free for the end of a text.
END_OF_TEXT = 50256
#: Tokens a model reads at once, and in one training batch.
CONTEXT, BATCH_TOKENS = 4096, 1 << 19
SHARDS = 8
#: Bytes of text or token ids that Python workers take at a time.
BATCH_BYTES = 1 << 24


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    # Python workers hold several copies of a batch.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{folder}/documents.parquet")


def _length(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def text_tokens(text: str = "text") -> Column:
    """The number of tokens that a model reads for a text."""
    return token_counts.token_count(text, tokenizer_file(PIECES))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of a model."""
    counted = _documents(spark, folder).select("doc_id", _length().alias("n_bytes"), text_tokens().alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to, to verify an encoding."""
    ranks = tokenizer_file(RANKS)
    encoded = encode_texts(_documents(spark, folder), ranks)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decode_tokens("ids", ranks), 256).alias("decoded_sha256"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of a held-out fifth."""
    documents = _documents(spark, folder).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    machine = toxicity.train(documents, labels)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score("text", machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of near-equal bytes that keep equal texts together, with a place for each document."""
    text = F.coalesce("text", F.lit(""))
    placed = sharding.assign_shards(_documents(spark, folder), SHARDS, _length() + 1, F.sha2(text, 256), columns={"text_crc32": F.crc32(text)})
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product to every fiftieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", vector_search.scaled_components("embedding").alias("weights"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training batches of sequences of like length in tokens."""
    return packing.pack_batches(packing.split_sequences(_documents(spark, folder), text_tokens(), CONTEXT), BATCH_TOKENS)


def write_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token ids in shuffled training order; returns where each sequence lies."""
    documents, ranks = _documents(spark, folder), tokenizer_file(RANKS)
    by_use = training_order.ids_by_use(documents, ranks, END_OF_TEXT)
    sequences = training_order.token_sequences(documents, ranks, CONTEXT, END_OF_TEXT, by_use)
    target = f"{state_root(spark)}/training_order-{uuid.uuid4().hex}"
    placed = training_order.write_shards(sequences, target, CONTEXT, END_OF_TEXT, by_use, key=20)
    return placed.select("slot", "shard", "n_tokens", F.col("keys").alias("doc_ids"), F.lit(target).alias("folder"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by sharing 85 % of their four-word shingles, by group."""
    return shingle_join.shingle_groups(_documents(spark, folder), words=4, percent=85)


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, the later half of the ids being looked up in an index of the earlier."""
    documents = _documents(spark, folder)
    ends = documents.agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).first()
    later = F.col("doc_id") > ((ends["first"] or 0) + (ends["last"] or 0)) // 2
    found = exact_duplicates.exact_duplicates(documents, is_new=later)
    kept = F.col("doc_id") == F.col("keep_key")
    return found.select("doc_id", F.col("keep_key").alias("keep_id"), "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with counts of the three basic kinds and where all of them stand."""
    basic = [rule.kind for rule in secrets.RULES[:3]]
    found = _documents(spark, folder).select("doc_id", secrets.secrets("text").alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    digest = F.sha2(listed(of(*basic)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed(F.col("found")).alias("spans"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes, with its error, that of all vectors of its label, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    found = vector_codes.compress_vectors(vectors, keep=("label",))
    most = F.lit((1 << 63) - 1).cast("decimal(38,0)")
    by_label = found.codes.groupBy(F.col("label").alias("of")).agg(F.least(F.sum(F.col("error").cast("decimal(38,0)")), most).cast("long").alias("label_error"))
    components = ",".join(str(x) for codebook in found.codebooks for entry in codebook for x in entry)
    codes = found.codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    digest = hashlib.sha256(components.encode()).hexdigest()
    return codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual each correspondence is in the corpus."""
    ranks = alignment.byte_level_ranks(tokenizer_file(BYTE_LEVEL))
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    found = alignment.align_tokenizers(_documents(spark, folder), ranks, tokenizer_file(PIECES), describe=digest)
    return found.withColumnRenamed("groups", "groups_sha256")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of 100 bytes or more that occur earlier in the corpus."""
    found = repeated_passages.remove_repeats(_documents(spark, folder))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    n_bytes = (F.octet_length("kept") + removed).alias("n_bytes")
    return found.select("doc_id", n_bytes, removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
