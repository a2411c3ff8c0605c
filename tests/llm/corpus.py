"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame

from tests.building import make_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñu".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents(spark, texts: list) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, or from texts with IDs assigned from 0."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return make_df(spark, rows, "doc_id bigint, text string")


def column(df: DataFrame, *cols: str) -> list:
    """Collect one column as values, or several as tuples, ordered by ``doc_id``."""
    rows = sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
    return [
        row[cols[0]] if len(cols) == 1 else tuple(row[col] for col in cols)
        for row in rows
    ]


def apply_random_edits(
    rng: random.Random, tokens: list, n_edits: int, vocab: list
) -> list:
    """Return a copy of ``tokens`` with random substitutions, insertions and deletions."""
    tokens = list(tokens)
    for _ in range(n_edits):
        index = rng.randint(0, len(tokens))
        tokens[index : index + rng.randint(0, 1)] = rng.choices(
            vocab, k=rng.randint(0, 1)
        )
    return tokens
