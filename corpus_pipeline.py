"""Convert raw documents to training token IDs in five sequential stages.

Usage: ``spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``. The input directory must contain the Parquet
tables ``documents``, ``labels`` and ``benchmark``. Set the TOKENIZER_DIR environment variable to the
vocabulary directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexloom.llm import byte_bpe
from indexloom.llm.decontamination import drop_contaminated
from indexloom.llm.line_chunks import remove_repeated_chunks
from indexloom.llm.queries import (
    RANKS_FILE,
    read_table,
    tokenizer_path,
    train_toxicity_with_holdout,
    with_token_digests,
)
from indexloom.llm.rows import settle
from indexloom.llm.simhash import drop_near_duplicates
from indexloom.llm.toxicity import drop_toxic
from indexloom.session import build_session
from indexloom.storage.scratch import create_scratch_folder


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_with_holdout(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks and recompute ``n_chars`` for modified documents.

    Documents reduced to whitespace are dropped. Unmodified documents pass through, including null and empty ones.
    """
    packed = docs.selectExpr("doc_id", "text", "struct(*) AS rest")
    cleaned = remove_repeated_chunks(
        packed.withColumn("rest", F.col("rest").withField("text", F.lit("")))
    )
    is_modified = F.size("removed_lines") > 0
    row = F.col("rest").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("rest.n_chars"))
        )
    return (
        cleaned.filter(~is_modified | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash group, choosing the lowest ID. Null and empty texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids`` and their digests, and replace ``text`` with the decoded tokens (empty for null input)."""
    ranks = byte_bpe.read_ranks(tokenizer_path(RANKS_FILE))
    tokens = with_token_digests(byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks))
    return tokens.withColumn("text", F.col("decoded").cast("string")).drop("decoded")


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to shared scratch storage, read back, and deleted once the next output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = None
    for _, stage in STAGES:
        previous_dir = scratch_dir
        scratch_dir = create_scratch_folder(spark)
        docs = settle(stage(spark, docs, sf_dir), scratch_dir)
        if previous_dir:
            previous_dir.remove()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("inputs", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.inputs).write.parquet(
        arguments.output
    )
