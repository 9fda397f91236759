"""Small test corpora and related helpers. All texts are synthetic."""

import itertools
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nextbuy.scratch import literal_table

_SYLLABLES = "an ble ca do er fi gu ha in jo ki lo me nu or pa qui re st tion um ve wa xe yo zu".split()
_COMMON_WORDS = "the of and to in a is that".split()


def generate_text(rng: random.Random, n_words: int, words_per_line: int = 40) -> str:
    """Generate sentences of random and common English words, in lines of about ``words_per_line`` words."""
    parts, starts_sentence = [], True
    for _ in range(n_words):
        random_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else random_word
        parts.append(word.capitalize() if starts_sentence else word)
        starts_sentence = rng.random() < 0.1
        parts.append(
            (".\n" if rng.random() < 10 / words_per_line else ". ")
            if starts_sentence
            else " "
        )
    return "".join(parts[:-1]) + "."


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = "".join(rng.choices(_SYLLABLES, k=5))
    return " ".join(words)


LONG_TEXT = generate_text(random.Random(1), 30_000)
_TYPICAL_TEXT = generate_text(random.Random(2), 120)

# Covers null IDs and texts, empty and blank texts, a long text, a long word, and duplicate texts, rows and IDs.
EDGE_CASE_ROWS = [
    (None, generate_text(random.Random(3), 30)),
    (None, None),
    (-7, None),
    (0, ""),
    (1, " \t\r\n\n "),
    (2, LONG_TEXT),
    (3, "in" * 10_000),
    (4, _TYPICAL_TEXT),
    (5, _TYPICAL_TEXT),
    (6, "One line only"),
    (6, "One line only"),
    (
        7,
        "Ünï ΟΔΟΣ İstanbul e\u0301 日本語。😀\u00a0 x\u2028 \x1f \x00 it's 12.5%  end ",
    ),
    (7, "Another text under the same id."),
    (2**62, "a <|endoftext|>  <|startoftext|>b </w>"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return literal_table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and others that may collide with internal columns, each with its own name as its value."""
    conflicting_cols = dict.fromkeys(
        [*names, "key", "_KEY", "_fields", "pos", "col", "shard", "odd.name"]
    )
    return docs_df.select("*", *[lit(name).alias(name) for name in conflicting_cols])


def sort_by_id(
    rows: Iterable[tuple[int | None, str | None]],
) -> list[tuple[int | None, str]]:
    """Sort rows by ID (nulls first) and then by text, replacing null texts with empty strings."""
    return sorted(
        ((doc_id, text or "") for doc_id, text in rows),
        key=lambda row: (row[0] is not None, *row),
    )


def similar_pairs(sets: Sequence[set], threshold: float) -> list[tuple[int, int]]:
    """Return the index pairs of all sets whose Jaccard similarity is at least ``threshold``."""
    pairs = itertools.combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a == b or len(a & b) / (len(a) + len(b) - len(a & b)) >= threshold
    ]


def connected_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return, for each index, the smallest non-null ID in its connected component."""
    components = [{index} for index in range(len(ids))]
    for left, right in edges:
        merged = components[left] | components[right]
        for index in merged:
            components[index] = merged
    return [
        min((ids[index] for index in component if ids[index] is not None), default=None)
        for component in components
    ]
