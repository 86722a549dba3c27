"""Helpers for building small test corpora. All words, insults and addresses are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.building import table

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui rö su ta ve wi xo zu".split()

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row doc_order text_hash digest score shard slot node rank line lines runs kept sketch set_id repeat words at "
    "length shingle key n_bytes copies class_id first place id host path rule verdict offset file part seq"
).split()


def generate_words(n_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words, seed):
    return " ".join(generate_words(n_words, seed))


def replace_random_words(text, n_edits, seed):
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def shingles(text, width=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    ]


def make_corpus_df(spark, texts, id_column="doc_id"):
    """Build a multi-partition DataFrame from (id, text) pairs or plain texts, which get their index as the ID."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    records = [{id_column: doc_id, "text": text} for doc_id, text in pairs]
    return table(spark, f"{id_column} long, text string", records).repartition(3)


def with_colliding_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in [*COLLIDING_COLUMNS, "odd.name"]}
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
