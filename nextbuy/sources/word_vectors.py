"""I/O for the word2vec text format: a header with the vocabulary size and dimension, then one word vector per line."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    forall,
    lit,
    rtrim,
    size,
    split,
    when,
)

from nextbuy.operators.embedding import WordVectors
from nextbuy.scratch import literal_table, stage
from nextbuy.sources.files import require_path
from nextbuy.sources.lines import read_lines


def read_word_vectors(spark: SparkSession, path: str, lang: str) -> DataFrame:
    """Read one language's word vectors. Raise ``ValueError`` if the file is malformed or doesn't match its header."""
    lines = read_lines(spark, require_path(spark, path, f"The {lang} vocabulary"))
    first_row = lines.filter(col("line_no") == 0).first()
    header = (
        re.fullmatch(r"([0-9]+) ([0-9]+) *", first_row["raw_line"])
        if first_row
        else None
    )
    if header is None:
        raise ValueError(f"{path} doesn't begin with a word count and a vector length.")
    expected_count, dim = map(int, header.groups())

    fields = lines.filter(col("line_no") > 0).select(
        "line_no", split(rtrim("raw_line"), " ").alias("fields")
    )
    vector = F.slice("fields", 2, size("fields")).try_cast("array<float>")
    parsed = stage(
        fields.select("line_no", col("fields")[0].alias("word"), vector.alias("vector"))
    )
    is_valid = (size("vector") == dim) & forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    actual_count, first_invalid_line = parsed.agg(
        count("*"), F.min(when(~is_valid, col("line_no")))
    ).first()
    if first_invalid_line is not None:
        raise ValueError(
            f"Line {first_invalid_line} of {path} doesn't hold a word and {dim} numbers."
        )
    if actual_count != expected_count:
        raise ValueError(
            f"{path} announces {expected_count} words but holds {actual_count}."
        )
    return parsed.select(lit(lang).alias("lang"), "word", "vector")


def write_word_vectors(word_vectors: WordVectors, path: str, lang: str) -> None:
    """Write one language's vectors as part files that form a word2vec text file when concatenated in name order.

    Words that are empty or contain whitespace are dropped, because the format can't represent them.
    """
    vectors = word_vectors.table.filter(
        (col("lang") == lang) & col("word").rlike(r"^[^ \t\r\n]+\z")
    )
    body = vectors.select(
        "word",
        concat_ws(" ", "word", col("vector").cast("array<string>")).alias("line"),
    )
    header = literal_table(
        vectors.sparkSession,
        [("", f"{vectors.count()} {word_vectors.width}")],
        "word string, line string",
    )
    header.union(body).orderBy("word").select("line").write.text(path)
