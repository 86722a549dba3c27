"""Write a corpus as compressed token-id files in doc_id order, and read it back.

Texts are range-partitioned once, and each task tokenizes its partition and streams it into `plane_format` files. A
manifest with one Parquet row per file records the file order and each file's offset in the global id sequence.

Every task attempt writes to unique file names, and only files from successful attempts enter the manifest, so
executor loss or speculative execution cannot corrupt the output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fairsky.llm.byte_bpe import encoder_for
from fairsky.llm.frames import text_or_empty
from fairsky.llm.plane_format import PlaneReader, PlaneWriter
from fairsky.llm.tasks import resolve_uri, map_batches, split_batches
from fairsky.llm.words import from_byte_buffer
from fairsky.operators.partitioning import get_parallelism
from fairsky.session import checkpointed

_TEXT_BATCH_BYTES = 1 << 22
_READ_BATCH_IDS = 1 << 21


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file settings: bits per plane (8 or 1), ids per chunk, ids before file rollover, and zstandard level."""

    plane_bits: int = 8
    chunk_ids: int = 1 << 16
    file_ids: int = 1 << 27
    level: int = 1

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError(f"unusable layout: {self}")


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    output_dir: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> DataFrame:
    """Tokenize each row, append `end_id`, write the ids to `output_dir` and return the manifest.

    `output_dir` must be a new directory shared by all executors. Null and empty texts produce only the end id. Rows
    are sorted by ascending doc_id, nulls last, with ties broken by a hash of the text. Duplicate rows are all
    written, and other columns are ignored. Empty input produces no token files.
    """
    spark = docs.sparkSession
    output_uri = resolve_uri(spark, output_dir)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_bits = max(
        end_id, 1, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    ).bit_length()
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        file_system, root = FileSystem.from_uri(output_uri)
        batches = split_batches(batches, _TEXT_BATCH_BYTES)
        partition_id = TaskContext.get().partitionId()
        for file_index, first_batch in enumerate(batches):
            encoder = encoder_for(tokenizer_bc.value)
            name = f"{partition_id:08d}-{file_index:06d}-{uuid.uuid4().hex}.planes"
            file_system.create_dir(root)
            with file_system.open_output_stream(f"{root}/{name}") as stream:
                writer = PlaneWriter(
                    stream, id_bits, layout.plane_bits, layout.chunk_ids, layout.level
                )
                for batch in chain([first_batch], batches):
                    ids, offsets = encoder.encode(batch["text"])
                    writer.add(
                        batch["doc_id"],
                        np.insert(ids, offsets[1:], end_id),
                        np.diff(offsets) + 1,
                    )
                    if writer.n_ids >= layout.file_ids:
                        break
                writer.finish()
                n_bytes = stream.tell()
            yield {
                "file": [name],
                "n_documents": [writer.n_documents],
                "n_ids": [writer.n_ids],
                "n_bytes": [n_bytes],
            }

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    id_order = F.asc_nulls_last("doc_id")
    # The hash limits skew: rows with a frequent or null id can span several range partitions.
    sort_keys = [id_order, F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files = checkpointed(
        map_batches(
            sorted_texts,
            write_partition,
            "file string, n_documents long, n_ids long, n_bytes long",
        )
    )
    start = F.sum("n_ids").over(Window.orderBy("file")) - F.col("n_ids")
    files.withColumn("start", start).write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Return one row per document: doc_id, start (its offset in the global id sequence), n_tokens and ids.

    With `packed`, the ids are returned as bytes (little-endian, unsigned 32-bit) instead of an array. The read
    fails if a file's ids are corrupt.
    """
    input_uri = resolve_uri(spark, input_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        file_system, root = FileSystem.from_uri(input_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{root}/{entry['file']}") as file:
                reader = PlaneReader(file)
                batch_starts = np.flatnonzero(
                    np.diff(reader.offsets[:-1] // _READ_BATCH_IDS, prepend=-1)
                )
                for start, stop in pairwise([*batch_starts, len(reader.doc_ids)]):
                    offsets = reader.offsets[start : stop + 1]
                    ids, rel_offsets = (
                        reader.read(offsets[0], offsets[-1]),
                        offsets - offsets[0],
                    )
                    yield {
                        "doc_id": reader.doc_ids[start:stop],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": (
                            from_byte_buffer(ids, 4 * rel_offsets)
                            if packed
                            else pa.ListArray.from_arrays(rel_offsets, ids.view("<i4"))
                        ),
                    }

    files = spark.read.parquet(f"{input_dir}/manifest").select("file", "start")
    n_files = files.count()
    schema_ddl = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        files.repartition(max(1, n_files // 4, min(n_files, get_parallelism(spark)))),
        read_files,
        schema_ddl,
    )
