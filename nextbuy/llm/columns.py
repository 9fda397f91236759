"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    nullif,
    split,
    transform,
    xxhash64,
)

_MAX_DOC_ID = 2**63 - 1
_SENTINEL_CHAR = "\uffff"


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(text, lit(""))


def row_hash() -> Column:
    """Hash a document's id and text. Unlike the id, the hash is never null and distinguishes texts that share an id."""
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


def document_key() -> Column:
    """Return a struct that identifies a document and sorts by id, nulls last."""
    sort_key = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return F.struct(sort_key.alias("place"), row_hash().alias("key"))


def doc_id_from_key(doc_key: Column) -> Column:
    """Extract the ``doc_id`` from a ``document_key`` struct."""
    return nullif(doc_key["place"], lit(_MAX_DOC_ID))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``. Spark would otherwise recompute it in every lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a large array literal from one delimited string, which is much faster than one expression per element."""
    strings = [str(value) for value in values]
    elements = (
        split(lit(_SENTINEL_CHAR.join(strings)), _SENTINEL_CHAR) if strings else array()
    )
    return elements.cast(f"array<{element_type}>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
