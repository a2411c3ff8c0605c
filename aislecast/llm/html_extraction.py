"""Extract a page's article as its maximum-scoring subsequence (Pasternack and Roth, 2009).

Words score positive and tags negative, with weights learned from labelled pages. A word scores the
fraction of similar words inside articles; a tag is penalized by the fraction of similar tags outside.
A single linear scan then finds the contiguous token range with the highest total score.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aislecast.llm.html_tokens import (
    DIVIDERS,
    LAYOUT_BLOCKS,
    PROSE_BLOCKS,
    Token,
    tokenize,
)
from aislecast.llm.rows import hash_sample, with_struct_fields
from aislecast.llm.tasks import map_partitions, apply_text_udf

# Penalty, measured in words, for a tag that never appears inside an article.
_TAG_COST = 3.25
# Dividers mark content boundaries, so a short teaser must not be enough to extend the range past one.
_DIVIDER_COST = 40
# A few templates dominate a crawl, so the prior keeps a minimum weight regardless of sample size.
_PRIOR_SHARE = 0.25
_PRIOR_PAGES = 5
_TOKEN_KINDS = PROSE_BLOCKS | LAYOUT_BLOCKS | {"a", "br", "furniture", "img", "link"}
_FEATURE_SHARES_SCHEMA = "is_word boolean, place string, kind string, share double"

Feature = tuple[bool, str, str]


@dataclass(frozen=True)
class TokenWeights:
    """Maps each token feature to the fraction of its tokens that belong to an article."""

    shares: Mapping[Feature, float] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        """Return the token's score: positive for words and negative for tags."""
        feature = _get_token_feature(token)
        share = self.shares.get(feature) or _prior(*feature)
        cost = _DIVIDER_COST if token.kind in DIVIDERS else _TAG_COST
        return -cost * (1 - share) if token.text is None else token.n_words * share

    def main_text(self, html: str) -> str:
        """Return the full text of every block overlapping the highest-scoring range, in page order."""
        tokens = tokenize(html)
        start, end = find_max_subarray([self.score(token) for token in tokens])
        selected_blocks = (
            range(tokens[start].block, tokens[end - 1].block + 1) if start < end else ()
        )
        return "\n\n".join(
            text for block, text in _block_texts(tokens) if block in selected_blocks
        )


def fit_token_weights(
    pages: DataFrame, label_col: str | None = None, sample_size: int = 10_000
) -> TokenWeights:
    """Fit token weights on about ``sample_size`` rows of ``pages``, which has an ``html`` column.

    ``label_col`` holds each page's ground-truth text, with blocks separated by blank lines. Pages
    without a label are labelled from their own article markup, if any, unless that markup
    excludes the page's densest prose. If no page is labelled, the weights fall back to the priors.
    """
    label = col(label_col) if label_col else lit(None)
    labelled = pages.select(
        col("html").cast("binary"), label.cast("string").alias("article")
    )
    sample = hash_sample(labelled, sample_size, "html").filter("html IS NOT NULL")
    by_feature = map_partitions(
        sample, _compute_feature_shares, _FEATURE_SHARES_SCHEMA
    ).groupBy("is_word", "place", "kind")
    shares = {}
    for *feature, total, n_pages in by_feature.agg(
        F.sum("share"), F.count("*")
    ).collect():
        data_weight = (1 - _PRIOR_SHARE) * n_pages / (n_pages + _PRIOR_PAGES)
        shares[tuple(feature)] = data_weight * total / n_pages + (
            1 - data_weight
        ) * _prior(*feature)
    return TokenWeights(shares)


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add ``text``: the article extracted from ``html``, with markup and boilerplate removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Null, empty and boilerplate-only pages produce an empty string.
    """

    def extract(html: bytes) -> tuple:
        return (weights.main_text(html.decode("utf-8-sig", errors="replace")),)

    return with_struct_fields(pages, apply_text_udf(extract, "text string", "html"))


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the half-open bounds of the subarray with the largest positive sum, earliest on ties."""
    best_sum = 0.0
    bounds = (0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_sum, bounds = running_sum, (start, end)
        elif running_sum <= 0:
            running_sum, start = 0.0, end
    return bounds


def _get_token_feature(token: Token) -> Feature:
    return (
        token.text is not None,
        token.place,
        token.kind if token.kind in _TOKEN_KINDS else "other",
    )


def _prior(is_word: bool, place: str, kind: str) -> float:
    if place == "dense":
        return 0.3 if kind == "link" else 0.995
    if place == "titled":
        return {"link": 0.05, "a": 0.7}.get(kind, 0.995)
    if is_word:
        return 0.05 if kind == "link" else 0.9 if kind in PROSE_BLOCKS else 0.3
    return 0.05 if kind in LAYOUT_BLOCKS or kind in ("a", "furniture") else 0.9


def _block_texts(tokens: list[Token]) -> Iterator[tuple[int, str]]:
    for block, block_tokens in groupby(tokens, lambda token: token.block):
        words = "".join(
            " " if token.kind == "br" else token.text or "" for token in block_tokens
        ).split()
        if words:
            yield block, " ".join(words)


def _compute_feature_shares(pages: Iterator[tuple]) -> Iterator[tuple]:
    """Yield, per page and feature, the fraction of tokens between the article's first and last word."""
    for html, article in pages:
        tokens = tokenize(html.decode("utf-8-sig", errors="replace"))
        if article is None:
            if not any(token.is_marked and token.place == "dense" for token in tokens):
                continue
            blocks = {token.block for token in tokens if token.is_marked}
        else:
            label_texts = set(article.split("\n\n"))
            blocks = {
                block for block, text in _block_texts(tokens) if text in label_texts
            }
        text_indices = [
            i
            for i, token in enumerate(tokens)
            if token.n_words and token.block in blocks
        ]
        if not text_indices:
            continue
        # The tags that open the first paragraph and close the last belong to the article too.
        block_range = range(
            tokens[text_indices[0]].block, tokens[text_indices[-1]].block + 2
        )
        total_counts, article_counts = Counter(), Counter()
        for index, token in enumerate(tokens):
            is_prose_tag = token.text is None and token.kind not in LAYOUT_BLOCKS
            is_article_tag = is_prose_tag and token.block in block_range
            total_counts[_get_token_feature(token)] += 1
            article_counts[_get_token_feature(token)] += (
                is_article_tag or text_indices[0] <= index <= text_indices[-1]
            )
        yield from (
            (*feature, article_counts[feature] / count)
            for feature, count in total_counts.items()
        )
