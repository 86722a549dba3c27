"""Predefined corpus queries. Each takes a session and a directory of `<table>.parquet` and processes a full table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsky.llm import nearest_neighbours, toxicity
from fairsky.llm.decontamination import find_leaks
from fairsky.llm.jaccard_join import cluster_near_duplicates
from fairsky.llm.line_dedup import dedup_lines
from fairsky.llm.piece_sampling import sample_segmentations
from fairsky.llm.sharding import shard_documents
from fairsky.llm.token_files import read_token_files, write_token_files
from fairsky.llm.url_filter import UrlRule, classify_urls
from fairsky.sources.warehouse import Warehouse

N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
END_ID = 2
BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def held_out() -> Column:
    """Return whether doc_id is in the holdout split, the third of documents excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.SubwordClassifier:
    """Train the toxicity classifier on the labelled documents outside the holdout split."""
    return toxicity.train_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every benchmark item found in a document, with its start position and similarity."""
    return find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot.

    Shard row counts differ by at most one, and exact duplicates are co-located where possible.
    """
    return shard_documents(
        read_corpus_table(spark, data_dir, "documents"), N_SHARDS
    ).select(
        "doc_id",
        (F.col("n_bytes") + ROW_OVERHEAD_BYTES).alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours.search(
        nearest_neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = toxicity.score_documents(docs, train_toxicity_model(spark, docs, data_dir))
    predicted = (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files in shared storage, then read back each one's offset, length and checksum."""
    output_dir = Warehouse.for_one_run(spark).path("tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        get_tokenizer_path(BYTE_BPE_FILE),
        output_dir,
        END_ID,
    )
    tokens = read_token_files(spark, output_dir, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed, along with the removed runs."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the rule or terms that determined the result."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings of each document, with their log inclusion probabilities."""
    return sample_segmentations(
        read_corpus_table(spark, data_dir, "documents"),
        get_tokenizer_path(PIECE_MODEL_FILE),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
