"""Remove boilerplate lines by mining line templates with a fixed-depth parse tree, as in log parsing.

Each line is assigned to a leaf by its token count and leading tokens. Within a leaf, a field that many lines share at
the same position is constant and the rest are variable, so ``Posted by ann in the garden forum`` and ``Posted by bob in
the garden forum`` have the same template. Log parsers learn templates incrementally. This module derives them from
aggregate counts, which are independent of line order and never require collecting a whole leaf in one task. All steps
use native Spark expressions.
"""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from nextbuy.llm.columns import bind_once, row_hash, unique_column_name
from nextbuy.operators.joins import lookup_join
from nextbuy.scratch import spool, temporary_spool

WILDCARD = "<*>"

# Email addresses, URLs and tokens containing a digit are treated as variable at any position.
_VARIABLE_TOKEN = r"(?<![^ ])[^ ]*?(?:[0-9@]|://)[^ ]*"
_MASKING_TRIGGER_PATTERN = r"[0-9@/\x09-\x0D]"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree configuration for template mining.

    A leaf is keyed by the token count and the first ``depth`` tokens. Each remaining token is a field. ``similarity``
    is the minimum fraction of constant tokens in a line, so a common prefix alone is not enough to share a template.
    """

    depth: int = 2
    similarity: float = 0.7

    def fields(self, tokens: Column) -> Column:
        """Hash each field, i.e. each token after the first ``depth``."""
        n_tokens = size(tokens)
        field_tokens = F.slice(tokens, self.depth + 1, n_tokens - self.depth)
        return when(
            n_tokens > self.depth, transform(field_tokens, lambda token: F.hash(token))
        )

    def least_constants(self, n_fields: Column) -> Column:
        """Return the minimum number of a line's fields that must be constant."""
        min_constants = (
            ceil(F.round((n_fields + self.depth) * self.similarity, 9)) - self.depth
        )
        return greatest(min_constants, lit(1)).cast("int")


def _mask_variable_tokens(line: Column) -> Column:
    """Normalize whitespace and mask variable tokens, unless masking would leave no letters (e.g. a row of numbers)."""

    def mask(normalized: Column) -> Column:
        masked = regexp_replace(normalized, _VARIABLE_TOKEN, WILDCARD)
        return bind_once(
            masked,
            lambda result: when(result.rlike(r"\p{L}"), result).otherwise(normalized),
        )

    needs_cleanup = (
        line.startswith(" ")
        | line.endswith(" ")
        | line.contains("  ")
        | line.rlike(_MASKING_TRIGGER_PATTERN)
    )
    return when(
        needs_cleanup, bind_once(trim(regexp_replace(line, r"\s+", " ")), mask)
    ).otherwise(line)


def _parse_lines(
    docs: DataFrame, tree: TemplateTree, min_documents: int, passage_words: int | None
) -> DataFrame:
    """Return one row per non-blank line, with hashes of its ``leaf``, masked text (``wording``) and ``fields``.

    ``quorum`` is the minimum document count for the line to be considered recurring. It is constant within a leaf.
    """
    lines = docs.select("doc_id", row_hash().alias("key"), "text").select(
        "doc_id", "key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    masked = lines.filter(col("line").rlike(r"\S")).withColumn(
        "line", _mask_variable_tokens(col("line"))
    )
    tokens = col("tokens")
    is_passage = lit(False) if passage_words is None else size(tokens) > passage_words
    return masked.withColumn("tokens", split("line", " ")).select(
        "doc_id",
        "key",
        "line_no",
        xxhash64(size(tokens), F.slice(tokens, 1, tree.depth)).alias("leaf"),
        xxhash64("line").alias("wording"),
        tree.fields(tokens).alias("fields"),
        when(is_passage, min(2, min_documents))
        .otherwise(min_documents)
        .alias("quorum"),
    )


def _filter_frequent_leaves(lines: DataFrame) -> DataFrame:
    """Keep lines in leaves large enough for a recurring template. ``mixed`` flags leaves with more than one wording."""
    leaves = lines.groupBy("leaf").agg(
        (count("*") >= F.min("quorum")).alias("busy"),
        (F.min("wording") < F.max("wording")).alias("mixed"),
    )
    return lookup_join(lines, leaves.filter("busy").drop("busy"), "leaf", "inner")


def _infer_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Assign a ``template`` to each ``wording`` that shares enough fields with other wordings in its leaf.

    A field's support is the number of wordings in the leaf that have it at the same position. A template's support is
    the k-th highest field support in the line, where k is the required number of constant fields. Fields with at most
    half the template's support are variable.
    """
    distinct_lines = (
        lines.filter("mixed").select("leaf", "wording", "fields").distinct()
    )
    exploded_fields = distinct_lines.select(
        "leaf",
        "wording",
        tree.least_constants(size("fields")).alias("needed"),
        posexplode("fields"),
    ).select("wording", "needed", xxhash64("leaf", "pos", "col").alias("cell"))
    support_counts = (
        exploded_fields.groupBy("cell")
        .agg(count("*").alias("support"))
        .filter("support > 1")
    )
    ranked = (
        lookup_join(exploded_fields, support_counts, "cell", "inner")
        .groupBy("wording", "needed")
        .agg(
            sort_array(collect_list(struct("support", "cell")), asc=False).alias(
                "shared"
            )
        )
        .filter(size("shared") >= col("needed"))
    )
    template_support = element_at("shared", col("needed"))["support"]
    constant_fields = F.filter(
        "shared", lambda field: 2 * field["support"] > template_support
    )
    return ranked.select(
        "wording", xxhash64(sort_array(constant_fields["cell"])).alias("template")
    )


def find_recurring_lines(
    docs: DataFrame,
    min_documents: int = 3,
    tree: TemplateTree = TemplateTree(),
    passage_words: int | None = None,
) -> DataFrame:
    """Find every line whose template occurs in at least ``min_documents`` documents.

    If ``passage_words`` is set, lines with more words than that need only two documents, since long lines are unlikely
    to repeat by chance.

    Returns ``doc_id``, the document's ``key``, the zero-based ``line_no``, the ``template`` hash, and the template's
    ``n_documents`` and smallest document id, ``first_doc_id``. Rows with the same id and text count as one document.
    Only hashes are shuffled, all counts use partial aggregation, and Spark splits joins skewed by very common lines.
    """
    with ExitStack() as stack:
        # The parsed lines hold a hash of every token in the corpus, so release them as soon as they are filtered.
        with temporary_spool(
            _parse_lines(docs, tree, min_documents, passage_words)
        ) as parsed:
            candidate_lines = stack.enter_context(
                temporary_spool(_filter_frequent_leaves(parsed))
            )
        labeled_lines = lookup_join(
            candidate_lines, _infer_templates(candidate_lines, tree), "wording"
        ).select(
            "doc_id",
            "key",
            "line_no",
            "quorum",
            coalesce("template", "wording").alias("template"),
        )
        labeled_lines = spool(labeled_lines)
    templates = labeled_lines.groupBy("template", "quorum").agg(
        count_distinct("key").alias("n_documents"),
        F.min("doc_id").alias("first_doc_id"),
    )
    recurring = templates.filter(col("n_documents") >= col("quorum"))
    return lookup_join(labeled_lines, recurring, ["template", "quorum"], "inner").drop(
        "quorum"
    )


def summarize_recurring_templates(
    docs: DataFrame,
    min_documents: int = 3,
    tree: TemplateTree = TemplateTree(),
    passage_words: int | None = None,
) -> DataFrame:
    """Summarize ``find_recurring_lines`` per template, with ``n_documents``, ``n_lines`` and an ``example`` line."""
    example_location = F.min(struct("key", "line_no")).alias("place")
    grouped = find_recurring_lines(docs, min_documents, tree, passage_words).groupBy(
        "template", "n_documents"
    )
    templates = grouped.agg(count("*").alias("n_lines"), example_location).select(
        "*", "place.*"
    )
    doc_templates = collect_list(
        struct("template", "n_documents", "n_lines", "line_no")
    ).alias("wanted")
    texts = docs.select(row_hash().alias("key"), "text").join(
        templates.groupBy("key").agg(doc_templates), "key"
    )

    def with_examples(all_lines: Column) -> Column:
        return transform(
            "wanted",
            lambda template: template.withField(
                "example", all_lines[template["line_no"]]
            ),
        )

    return (
        texts.dropDuplicates(["key"])
        .select(inline(bind_once(split("text", "\n"), with_examples)))
        .drop("line_no")
    )


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 3,
    keep_first: bool = True,
    tree: TemplateTree = TemplateTree(),
    count_column: str = "n_dropped_lines",
    passage_words: int | None = None,
) -> DataFrame:
    """Remove the lines found by ``find_recurring_lines`` from ``text``, and add their count as ``count_column``.

    With ``keep_first``, each template is retained in the documents with its smallest id, so heavily duplicated text is
    kept once instead of being removed from the corpus. A null id is the smallest only if all the template's ids are
    null. ``passage_words`` reduces a copied document to its short lines, which breaks later near-duplicate detection.

    Lines are split on line feeds. Blank lines and lines that repeat only within one document are kept. No rows are
    dropped: null text stays null, text with all lines removed becomes empty, and duplicate rows get the same result.
    """
    key_col = unique_column_name(docs, "_key")
    line_nos_col = unique_column_name(docs, "_line_numbers")
    lines = find_recurring_lines(docs, min_documents, tree, passage_words)
    if keep_first:
        lines = lines.filter(~col("doc_id").eqNullSafe(col("first_doc_id")))
    lines_to_drop = spool(
        lines.groupBy(col("key").alias(key_col)).agg(
            collect_set("line_no").alias(line_nos_col)
        )
    )

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), size(all_lines) - 1), line_nos_col
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: all_lines[line_no]), "\n"
        )

    is_unchanged = col(line_nos_col).isNull()
    updated_columns = {
        "text": when(is_unchanged, col("text")).otherwise(
            bind_once(split("text", "\n"), join_remaining_lines)
        ),
        count_column: when(is_unchanged, 0).otherwise(size(line_nos_col)).cast("long"),
    }
    # Force a sort-merge join: this table grows with the corpus, and its compressed size understates its broadcast size.
    joined = docs.withColumn(key_col, row_hash()).join(
        lines_to_drop.hint("merge"), key_col, "left"
    )
    return joined.withColumns(updated_columns).drop(key_col, line_nos_col)
