"""Distinguish random strings from ordinary identifiers using two character-level Markov chains."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    greatest,
    initcap,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    stack,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from nextbuy.llm.columns import bind_once, row_hash, text_or_empty
from nextbuy.llm.workers import sample_documents

# Character classes that occur in secret keys and identifiers.
CHARACTER_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    string.digits,
    "+",
    "/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"

_CHAR_INDEX_TABLE = bytes.maketrans(ALPHABET.encode(), bytes(range(len(ALPHABET))))
_WORDS_PER_IDENTIFIER = 3


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for every character transition."""

    log_ratios: np.ndarray

    def log_likelihood_ratio(self, candidate: str) -> float:
        """Score a string over ``ALPHABET``. The score is positive if the random model is the more likely one."""
        char_indices = np.frombuffer(
            candidate.encode().translate(_CHAR_INDEX_TABLE), np.uint8
        )
        return float(self.log_ratios[char_indices[:-1], char_indices[1:]].sum())


def _transition_probabilities(counts: np.ndarray, backoff: float) -> np.ndarray:
    """Interpolate character-level transition probabilities with class-level ones, which generalize to unseen words."""
    membership = np.array(
        [[char in char_class for char_class in CHARACTER_CLASSES] for char in ALPHABET],
        float,
    )
    class_transitions = membership.T @ counts @ membership + 1
    class_transitions /= class_transitions.sum(axis=1, keepdims=True)
    backoff_probs = (
        membership @ (class_transitions / membership.sum(axis=0)) @ membership.T
    )
    char_probs = (counts + backoff_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return (1 - backoff) * char_probs + backoff * backoff_probs


def fit_randomness_model(samples: DataFrame, backoff: float = 0.5) -> RandomnessModel:
    """Fit both Markov chains on a string column ``sample`` and its boolean label column ``random``.

    Bigrams are counted in Spark, so at most ``2 * len(ALPHABET) ** 2`` rows are collected. Nulls and characters outside
    the alphabet are skipped. If either label has no samples, every log ratio is 0 and no string is scored as random.
    """
    bigrams = regexp_extract_all("sample", lit(f"(?=({CHARACTER_PATTERN}{{2}}))"), 1)
    transitions = samples.filter(col("random").isNotNull()).select(
        "random", explode(bigrams).alias("step")
    )
    counts = np.zeros((2, len(ALPHABET), len(ALPHABET)))
    for is_random, (first, second), count in (
        transitions.groupBy("random", "step").count().collect()
    ):
        counts[int(is_random), ALPHABET.index(first), ALPHABET.index(second)] = count
    if not counts.any(axis=(1, 2)).all():
        return RandomnessModel(np.zeros(counts.shape[1:]))
    ordinary_probs, random_probs = (
        _transition_probabilities(label_counts, backoff) for label_counts in counts
    )
    return RandomnessModel(np.log(random_probs / ordinary_probs))


def _random_choice(choices: list[Column], seed: Column) -> Column:
    return coalesce(
        *[
            when(seed % len(choices) == index, choice)
            for index, choice in enumerate(choices)
        ]
    )


def _random_identifier(words: Column, seed: Column) -> Column:
    """Join words in an identifier, path or URL style selected by ``seed``."""
    capitalized = transform(words, lambda word: initcap(word))
    number = (seed % 2999).cast("string")
    styles = [
        array_join(words, ""),
        array_join(words, "_"),
        array_join(words, "/"),
        array_join(capitalized, ""),
        array_join(capitalized, "-"),
        upper(array_join(words, "_")),
        concat_ws("-", words, number),
        concat_ws("", capitalized, number),
        concat_ws("_", number, words),
    ]
    return _random_choice(styles, seed)


def _random_string(seed: Column) -> Column:
    """Hash ``seed`` and format the digest in a common key encoding (hex, base64 or base36)."""
    digest = sha2(seed.cast("string"), 256)
    base64 = F.base64(unhex(digest))
    base36 = concat(
        *[
            substring(conv(substring(digest, start, 15), 16, 36), 2, 11)
            for start in (1, 16, 31)
        ]
    )
    return _random_choice(
        [
            digest,
            upper(digest),
            base64,
            translate(base64, "+/", "-_"),
            base36,
            lower(base36),
        ],
        seed,
    )


def generate_labelled_samples(docs: DataFrame, sample_rows: int = 200) -> DataFrame:
    """Generate synthetic training data from about ``sample_rows`` documents of an unlabelled corpus.

    Negative samples are identifiers built from the documents' words. One random string is generated for each as a
    positive sample.
    """

    def chunk_words(words: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(words), lit(1)), lit(_WORDS_PER_IDENTIFIER)
        )
        return transform(
            starts, lambda start: F.slice(words, start, _WORDS_PER_IDENTIFIER)
        )

    words = regexp_extract_all(
        lower(text_or_empty()), lit("(?<![a-z0-9])[a-z]++(?![0-9])"), 0
    )
    word_chunks = sample_documents(docs, sample_rows).select(
        row_hash().alias("key"),
        posexplode(bind_once(words, chunk_words)).alias("place", "words"),
    )
    seed = pmod(xxhash64("key", "place"), lit(2**62))
    samples = stack(
        lit(2),
        _random_identifier(col("words"), seed),
        lit(False),
        _random_string(seed),
        lit(True),
    )
    return word_chunks.filter(size("words") > 0).select(
        samples.alias("sample", "random")
    )
