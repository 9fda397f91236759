"""Column expressions for site codes, languages and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    substring,
    unhex,
    when,
)

# Maps each marketplace site code to its language.
SITE_LANGUAGES = {"MLB": "pt", "MLM": "es"}

# Matches runs of letters and digits, keeping sizes like 2,75 as one token. The quantifiers are possessive because
# Java otherwise recurses once per repetition, and a long list of numbers would cause a stack overflow.
TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:[.,][0-9]++)*+"


def site_code(code: Column | str) -> Column:
    """Extract the site code (the first three characters) from a category or domain id."""
    return substring(code, 1, 3)


def site_language(code: Column | str) -> Column:
    """Return the language of a category or domain id, falling back to the site code for unknown sites."""
    site = site_code(code)
    return coalesce(
        *[
            when(site == known_site, lang)
            for known_site, lang in SITE_LANGUAGES.items()
        ],
        site
    )


def vocabulary_language(lang: Column) -> Column:
    """Return the word vector language to use: ``pt`` for Portuguese and ``es`` for everything else."""
    return when(lang == "pt", "pt").otherwise("es")


def normalize_text(text: Column | str) -> Column:
    """Lowercase a title or search query, treating null as empty. Accents and whitespace are preserved."""
    return lower(coalesce(text, lit("")))


def tokens(text: Column | str) -> Column:
    """Split the full text into lowercase tokens, preserving order and duplicates."""
    return regexp_extract_all(normalize_text(text), lit(TOKEN_PATTERN), 0)


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return unhex(sha2(text, 256))
