"""From raw documents to training batches: filter, remove duplicates, redact and pack.

Each stage reads the documents that the stage before it kept. All but the last return documents with all their columns.
Rows are told apart by numbers that are stored with them, so ids may be null or repeat.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import exact_duplicates, packing, secrets, shingle_join, toxicity
from tillstream.llm.queries import BATCH_TOKENS, CONTEXT, text_tokens
from tillstream.session import new_state_dir

#: Name of the column that tells rows apart; not a name that documents have.
_ROW = "__row"


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, written once to the shared checkpoint folder.

    Numbers follow from how files are split among tasks, which can change between two reads. Only stored ones stay.
    """
    target = new_state_dir(spark, "numbered")
    docs.withColumn(_ROW, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(target)
    return spark.read.parquet(target)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not hold for toxic. Texts that are null or empty stay."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    machine = toxicity.train(docs, labels)
    score = toxicity.toxicity_score("text", machine)
    return docs.where((F.coalesce(F.length("text"), F.lit(0)) == 0) | (score < 0.5))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text but for the case of A-Z: that with the largest id. Null is empty."""
    rows = _numbered(spark, docs)
    found = exact_duplicates.exact_duplicates(rows.withColumn("__key", F.struct("doc_id", _ROW)), is_new=F.pmod(_ROW, F.lit(2)) == 1, key="__key")
    kept = found.where(F.col("__key") == F.col("keep_key")).select(F.col(f"__key.{_ROW}").alias(_ROW))
    return rows.join(kept, _ROW, "left_semi").drop(_ROW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by sharing 80 % of five-word shingles. Texts without words all stay."""
    rows = _numbered(spark, docs)
    found = shingle_join.shingle_groups(rows, words=5, percent=80, key=_ROW)
    kept = found.where(F.col(_ROW) == F.col("component_id")).select(_ROW)
    return rows.join(kept, _ROW, "left_semi").drop(_ROW)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each credential in their texts replaced by its kind in brackets."""
    found = docs.withColumn("__found", secrets.secrets("text"))
    redacted = found.withColumn("text", secrets.redact(F.col("text"), F.col("__found"))).drop("__found")
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Batches of sequences of like length in tokens; a null text is one sequence of length 0."""
    return packing.pack_batches(packing.split_sequences(docs, text_tokens(), CONTEXT), BATCH_TOKENS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder. Each stage's rows are written to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_state_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        target = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
