"""Tests for the suffix array and line deduplication, checked against brute-force implementations."""

import random

import pytest

from fairsky.llm.line_dedup import dedup_lines, drop_repeated_lines
from fairsky.llm.suffix_array import find_longest_previous_matches, compute_prefix_ranks
from fairsky.session import checkpointed
from tests.building import table
from tests.llm.corpus import (
    make_corpus_df,
    sort_rows,
    generate_text,
    with_colliding_columns,
)


def common_prefix_length(left, right):
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def dedup_brute_force(texts, min_chars, min_lines):
    seen, results = set(), []
    for lines in (text.split("\n") for text in texts):
        non_blank, removed_indices = [
            (i, line.strip()) for i, line in enumerate(lines) if line.strip()
        ], set()
        for first in range(len(non_blank)):
            for last in range(first, len(non_blank)):
                run = tuple(line for _, line in non_blank[first : last + 1])
                if (
                    run in seen
                    and len(run) >= min_lines
                    and sum(map(len, run)) >= min_chars
                ):
                    removed_indices.update(
                        range(non_blank[first][0], non_blank[last][0] + 1)
                    )
                seen.add(run)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


def test_suffix_ranks_and_longest_previous_matches_agree_with_brute_force(spark):
    rng = random.Random(1)
    sequences = [
        tuple(rng.choices(range(2), k=rng.randint(1, 16))) for _ in range(30)
    ] + [(1,) * 16] * 2
    suffixes = {
        17 * i + offset: seq[offset:]
        for i, seq in enumerate(sequences)
        for offset in range(len(seq))
    }
    symbols = [
        {"place": pos, "remaining": len(suffix), "rank": suffix[0]}
        for pos, suffix in suffixes.items()
    ]
    levels = compute_prefix_ranks(
        table(spark, "place long, remaining int, rank long", symbols), checkpointed
    )

    ranked = sorted({(row.rank, suffixes[row.place]) for row in levels[-1].collect()})
    assert [suffix for _, suffix in ranked] == sorted(set(suffixes.values()))
    assert len(dict(ranked)) == len(ranked)
    match_lengths = {
        pos: max(
            (
                common_prefix_length(suffix, other)
                for other_pos, other in suffixes.items()
                if other_pos < pos
            ),
            default=0,
        )
        for pos, suffix in suffixes.items()
    }
    actual = find_longest_previous_matches(levels, checkpointed).collect()
    assert sort_rows(actual) == sort_rows(
        pair for pair in match_lengths.items() if pair[1]
    )


@pytest.mark.parametrize(("min_chars", "min_lines"), [(12, 1), (0, 4)])
def test_line_dedup_matches_brute_force(
    spark, as_if_large, many_partitions, min_chars, min_lines
):
    rng = random.Random(min_chars)
    lines = ["a", "bb", " bb\r", "ccc", "a line that is long", "", " "]
    texts = [
        "\n".join(
            rng.choice([*lines, f"once {doc_id} {line_no}"])
            for line_no in range(rng.randint(1, 16))
        )
        for doc_id in range(60)
    ]
    texts += [texts[3], f"{texts[5]}\n{texts[6]}", "a\n" * 15]
    results = (
        dedup_lines(make_corpus_df(spark, texts), min_chars, min_lines)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        [row.text for row in results]
        == dedup_brute_force(texts, min_chars, min_lines)
        != texts
    )


def test_preserves_schema_and_drops_only_documents_emptied_by_dedup(spark):
    shared_line = generate_text(60, 1)
    repeated_line = generate_text(60, 2)
    long_text = "\n".join(f"line {i}" for i in range(100_000))
    unchanged = [
        (1, f"{shared_line}\nend"),
        (1, f"{shared_line}\nend"),
        (2, None),
        (3, ""),
        (4, "\n \n"),
        (5, "end"),
    ]
    changed = [
        (None, f"mine\n{shared_line}"),
        (6, f"{repeated_line}\n\n{repeated_line}"),
        (7, f"{long_text}\n{shared_line}"),
        (8, f"{shared_line}\n"),
    ]
    docs_df = make_corpus_df(spark, unchanged + changed)
    docs_df = with_colliding_columns(
        docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    result_df = drop_repeated_lines(docs_df)
    expected = [*unchanged, (None, "mine"), (6, f"{repeated_line}\n"), (7, long_text)]
    assert result_df.dtypes == docs_df.dtypes
    assert sort_rows(
        result_df.select("doc_id", "text", "n_chars", "runs").collect()
    ) == sort_rows(
        (doc_id, text, None if text is None else len(text), "runs")
        for doc_id, text in expected
    )


def test_keeps_one_copy_of_heavily_repeated_line(spark):
    (row,) = dedup_lines(make_corpus_df(spark, ["again\n" * 20_000 + "end"])).collect()
    assert (row.text, row.n_removed, list(map(tuple, row.runs))) == (
        "again\nend",
        19_999,
        [(1, 19_999)],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_corpus_df(spark, [])).isEmpty()
