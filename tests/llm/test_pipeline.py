"""End-to-end tests for the corpus pipeline. The toxic term and all texts are synthetic."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from fairsky.llm import queries
from fairsky.llm.piece_sampling import decode_ids
from fairsky.sources.warehouse import Warehouse
from tests.building import table
from tests.llm.corpus import (
    make_corpus_df,
    replace_random_words,
    sort_rows,
    generate_text,
    with_colliding_columns,
)


def write_tables(spark, data_dir, rows, labels, items):
    docs_df = make_corpus_df(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "'web' AS source", "length(text) AS n_chars"
    )
    with_colliding_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    labels = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels]
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_corpus_df(spark, items, "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


@pytest.mark.parametrize("filled", [True, False], ids=["planted", "empty"])
def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path, filled):
    clean = [(doc_id, generate_text(100, doc_id)) for doc_id in range(200)]
    toxic = [
        (doc_id, f"{generate_text(30, doc_id)} snargleworm")
        for doc_id in range(200, 250)
    ]
    benchmark_item = generate_text(30, 900)
    unique_text = generate_text(60, 901)
    injected = [
        (300, f"you snargleworm {generate_text(20, 902)}"),
        (301, clean[0][1]),
        (302, f"{unique_text}\n{clean[1][1]}"),
        (303, replace_random_words(clean[2][1], 1, 0)),
        (304, f"{generate_text(80, 903)} {benchmark_item} {generate_text(80, 904)}"),
        (305, None),
        (306, ""),
        (None, generate_text(50, 905)),
        clean[3],
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in clean + toxic]
    write_tables(
        spark,
        tmp_path,
        (clean + toxic + injected) * filled,
        labels * filled,
        [benchmark_item] * filled,
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_text = decode_ids(
        spark,
        F.col("segmentations")[0],
        queries.get_tokenizer_path(queries.PIECE_MODEL_FILE),
    )
    expected = [*clean, (302, unique_text), (305, ""), injected[7]] * filled
    assert sort_rows(encoded_df.select("doc_id", decoded_text).collect()) == sort_rows(
        expected
    )


def test_failed_run_resumes_from_last_completed_stage(spark, tmp_path, monkeypatch):
    write_tables(spark, tmp_path, ["text"], [], [])
    warehouse = Warehouse(spark, str(tmp_path / "output"))

    def resume_with(*stage_exprs):
        stages = [
            lambda spark, df, data_dir, sql=sql: df.withColumn("text", F.expr(sql))
            for sql in stage_exprs
        ]
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(("first", "second"), stages))
        )
        return corpus_pipeline.resume_pipeline(warehouse, str(tmp_path)).first().text

    with pytest.raises(Exception, match="stopped midway"):
        resume_with("upper(text)", "text || raise_error('stopped midway')")
    assert resume_with("'not run again'", "text || '!'") == "TEXT!"
    assert resume_with("'not run again'", "'nor this'") == "TEXT!"
