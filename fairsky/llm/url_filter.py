"""Classify URLs by host and path rules, falling back to a weighted vocabulary when no rule matches.

One Aho-Corasick pass finds all terms in a URL, regardless of vocabulary size. Rows are classified independently, so
there is no shuffle and frequent hosts cause no skew.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsky.llm.tasks import map_batches

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")


@dataclass(frozen=True)
class Term:
    """A term to match. Unless `inside_words` is set, it matches only with no letter directly before or after it."""

    text: str
    strict: bool = False
    weight: float = 1.0
    inside_words: bool = False


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host and its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")


# Starter vocabulary for adult, gambling, piracy and pharma spam. Terms with benign uses are soft or down-weighted.
VOCABULARY = (
    *(
        Term(text, strict=True, inside_words=True)
        for text in ("porn", "hentai", "onlinecasino", "sexcam")
    ),
    *(
        Term(text, strict=True)
        for text in ("xxx", "nsfw", "camgirl", "camgirls", "warez")
    ),
    *(
        Term(text)
        for text in (
            "sex",
            "nude",
            "nudes",
            "naked",
            "erotic",
            "escort",
            "escorts",
            "fetish",
        )
    ),
    *(
        Term(text)
        for text in ("casino", "poker", "betting", "jackpot", "roulette", "slots")
    ),
    *(
        Term(text)
        for text in (
            "viagra",
            "cialis",
            "pills",
            "torrent",
            "keygen",
            "crack",
            "cracked",
        )
    ),
    *(
        Term(text, weight=0.5)
        for text in (
            "adult",
            "dating",
            "webcam",
            "bet",
            "bonus",
            "cheap",
            "free",
            "hot",
        )
    ),
)


@dataclass(frozen=True)
class Vocabulary:
    """Terms to match, and the minimum distinct count and total weight of soft terms needed to block a URL."""

    terms: Sequence[Term] = VOCABULARY
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule] = (),
    vocabulary: Vocabulary = Vocabulary(),
    id_column: str = "page_id",
) -> DataFrame:
    """Return the id, host, path, rule, verdict, strict_terms, soft_terms and soft_weight of each input row.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased, and the path continues to `?` or `#`.
    Both are empty if `url` is null or has no `://`. The longest matching rule sets the verdict, with ties going to
    block. If no rule matches, one strict term or enough soft terms anywhere in the percent-decoded URL block it; a
    null URL is allowed. Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPER,
        _ASCII_UPPER.lower(),
    )
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed = pages.select(
        pages[id_column].alias("id"),
        host.alias("host"),
        path.alias("path"),
        url.alias("url"),
    )
    schema_ddl = (
        f"id {parsed.schema['id'].dataType.simpleString()}, host string, path string, "
        "strict_terms array<string>, soft_terms array<string>, soft_weight double"
    )
    with_terms = map_batches(
        parsed, partial(_find_terms, tuple(vocabulary.terms)), schema_ddl
    )
    meets_thresholds = (F.size("soft_terms") >= vocabulary.min_soft_terms) & (
        F.col("soft_weight") >= vocabulary.min_soft_weight
    )
    term_verdict = F.when(
        (F.size("strict_terms") > 0) | meets_thresholds, "block"
    ).otherwise("allow")
    return with_terms.withColumn("fit", _longest_matching_rule(rules)).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", term_verdict).alias("verdict"),
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def _longest_matching_rule(rules: Iterable[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block"),
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _find_terms(
    terms: Sequence[Term], batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    automaton = ahocorasick.Automaton()
    for term in terms:
        automaton.add_word(term.text.lower(), term)
    automaton.make_automaton()
    for batch in batches:
        matches_per_url = [
            _match_url_terms(url, automaton) if len(automaton) else []
            for url in batch["url"].to_pylist()
        ]
        yield dict(
            zip(batch.column_names, batch.columns),
            strict_terms=[
                [term.text for term in matches if term.strict]
                for matches in matches_per_url
            ],
            soft_terms=[
                [term.text for term in matches if not term.strict]
                for matches in matches_per_url
            ],
            soft_weight=[
                float(sum(term.weight for term in matches if not term.strict))
                for matches in matches_per_url
            ],
        )


def _match_url_terms(url: str, automaton: ahocorasick.Automaton) -> list[Term]:
    """Return the distinct terms in a URL, matching both with and without splitting `camelCase` into words."""
    url, matches = unquote(url), set()
    for text in {f" {url} ".lower(), f" {_CAMEL_CASE_BOUNDARY.sub(' ', url)} ".lower()}:
        for end_index, term in automaton.iter(text):
            before = text[end_index - len(term.text.lower())]
            after = text[end_index + 1 : end_index + 2]
            if term.inside_words or not (before.isalpha() or after.isalpha()):
                matches.add(term)
    return sorted(matches, key=lambda term: term.text)
