"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All stages except the last
preserve their input columns, regardless of column names. Every stage accepts an empty DataFrame.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

writes each stage's output to OUTPUT_DIR. Rerunning after a failure resumes from the last completed stage.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from fairsky.llm.decontamination import drop_contaminated
from fairsky.llm.jaccard_join import drop_near_duplicates
from fairsky.llm.line_dedup import drop_repeated_lines
from fairsky.llm.piece_sampling import sample_segmentations
from fairsky.llm.queries import (
    PIECE_MODEL_FILE,
    read_corpus_table,
    get_tokenizer_path,
    train_toxicity_model,
)
from fairsky.llm.toxicity import drop_toxic
from fairsky.session import build_session
from fairsky.sources.warehouse import Warehouse

_SUCCESS_MARKER = "_finished"


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on `labels`.

    Null and empty texts are kept, and duplicate rows get the same classification.
    """
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left with no content.

    Texts that were already null or empty are kept.
    """
    return drop_repeated_lines(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each row and decode them back to text. Nulls encode as empty text."""
    return sample_segmentations(docs, get_tokenizer_path(PIECE_MODEL_FILE))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_per_class),
    ("decontamination", reject_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in shared storage for the next stage to read."""
    return resume_pipeline(Warehouse.for_one_run(spark), sf_dir)


def resume_pipeline(warehouse: Warehouse, sf_dir: str) -> DataFrame:
    """Run the stages that have not yet completed. The warehouse must be dedicated to this input.

    Each attempt writes to its own directory and is committed only on success, so no output is overwritten.
    """
    docs = read_corpus_table(warehouse.spark, sf_dir, "documents")
    for name, stage in STAGES:
        if completed_dataset := find_completed_output(warehouse, name):
            docs = warehouse.read(completed_dataset)
        else:
            attempt_dataset = f"{name}/{uuid.uuid4().hex}"
            docs = warehouse.write(
                attempt_dataset, stage(warehouse.spark, docs, sf_dir)
            )
            warehouse.write_note(f"{name}/{_SUCCESS_MARKER}", attempt_dataset)
    return docs


def find_completed_output(warehouse: Warehouse, stage_name: str) -> str:
    """Return the name of a stage's output dataset, or an empty string if the stage has not completed."""
    return warehouse.read_note(f"{stage_name}/{_SUCCESS_MARKER}")


def main() -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir",
        help="the folder of the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output_dir", help="the shared folder for the stages' results")
    arguments = parser.parse_args()
    warehouse = Warehouse(build_session(), arguments.output_dir)
    resume_pipeline(warehouse, arguments.data_dir)
    for name, _ in STAGES:
        output_dataset = find_completed_output(warehouse, name)
        print(
            f"{name}: {warehouse.read(output_dataset).count()} rows in {warehouse.path(output_dataset)}"
        )


if __name__ == "__main__":
    main()
