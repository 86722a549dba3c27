"""Tests for the toxicity classifier on held-out labels and unseen misspellings."""

import pytest

from fairsky.llm import queries
from fairsky.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_documents,
    train_classifier,
)
from tests.building import table
from tests.llm.corpus import (
    make_corpus_df,
    sort_rows,
    generate_text,
    with_colliding_columns,
)

# These insults and the surrounding texts are synthetic test data.
INSULTS = ["snargleworm", "blithercrump"]
SMALL_TRAINING_CONFIG = TrainingConfig(bucket_bits=16, min_updates=2000)


def make_labels_df(spark, labels):
    return table(
        spark,
        "doc_id long, toxic int",
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels],
    )


def training_data(spark):
    texts = [
        generate_text(40, seed) + (f" {INSULTS[seed % 2]}" if seed % 5 == 0 else "")
        for seed in range(400)
    ]
    labels = [
        *((seed, int(seed % 5 == 0)) for seed in range(401)),
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
    ]
    return with_colliding_columns(
        make_corpus_df(spark, [*texts, None])
    ), make_labels_df(spark, labels)


def score_texts(spark, model, texts):
    return [
        row.score
        for row in score_documents(make_corpus_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_classifier(*training_data(spark), SMALL_TRAINING_CONFIG)


def test_detects_unseen_misspellings(spark, model):
    suffixes = [
        "SNARGLEWORM!",
        "snargleworms",
        "snarglewurm",
        "blitthercrump",
        "",
        "harmless",
    ]
    scores = score_texts(
        spark, model, [f"{generate_text(20, 900)} {suffix}" for suffix in suffixes]
    )
    assert [score >= 0.7 for score in scores] == [True] * 4 + [False] * 2


def test_short_text_is_not_flagged_for_slight_overlap_with_insult(spark, model):
    scores = score_texts(
        spark, model, ["snap", "jump", "blip", INSULTS[0], f"you {INSULTS[1]}"]
    )
    assert [score >= 0.7 for score in scores] == [False] * 3 + [True] * 2


def test_score_uses_full_text_and_is_independent_of_other_rows(spark, model):
    long_text = generate_text(100_000, 901)
    toxic_text = f" {INSULTS[0]}" * 5000
    texts = [
        long_text,
        long_text + toxic_text,
        f"{toxic_text} {long_text}",
        None,
        "",
        "?",
    ]
    (
        clean_score,
        suffix_score,
        prefix_score,
        null_score,
        empty_score,
        punctuation_score,
    ) = score_texts(spark, model, texts)
    assert (
        clean_score < 0.3
        and suffix_score > 0.7
        and suffix_score == pytest.approx(prefix_score)
    )
    assert null_score == empty_score == punctuation_score == 0
    assert score_texts(spark, model, [long_text]) == [clean_score]


def test_drops_only_toxic_rows_regardless_of_ids_and_columns(spark, model):
    clean_rows = [
        (1, generate_text(30, 902)),
        (1, generate_text(30, 902)),
        (None, None),
        (2, ""),
    ]
    docs_df = with_colliding_columns(
        make_corpus_df(spark, [*clean_rows, (1, INSULTS[0]), (None, INSULTS[1])])
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        clean_rows
    )
    assert drop_toxic(make_corpus_df(spark, []), model).isEmpty()


def test_bounded_training_sample_is_independent_of_partitioning(spark):
    (docs_df, labels_df), config = training_data(spark), TrainingConfig(
        max_documents=120, max_text_bytes=20_000, bucket_bits=16
    )
    first_model, second_model = (
        train_classifier(docs_df.repartition(num_partitions), labels_df, config)
        for num_partitions in (1, 5)
    )
    assert (first_model.embeddings == second_model.embeddings).all()
    assert score_texts(spark, first_model, [INSULTS[0]])[0] > 0.7


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    classifier = train_classifier(
        make_corpus_df(spark, ["some words"]),
        make_labels_df(spark, labels),
        SMALL_TRAINING_CONFIG,
    )
    assert score_texts(spark, classifier, [INSULTS[0]])[0] <= 0.5


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, small_data):
    scored_df = queries.toxicity_scores(spark, small_data).filter("held_out")
    rows = scored_df.join(
        queries.read_corpus_table(spark, small_data, "labels"), "doc_id"
    ).collect()
    toxic_preds, clean_preds = (
        [row.predicted for row in rows if row.toxic == label] for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.7 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.02 * len(clean_preds)
