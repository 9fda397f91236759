"""Document fingerprinting with spot signatures (Theobald et al., 2008), implemented as Spark expressions.

A signature is a stopword (the anchor) plus a chain of the content words that follow it. Anchors are frequent in prose
and rare in menus and advertisements, so signatures capture a page's main content and ignore its boilerplate. Sets of
very different sizes can't be similar, so only the same or adjacent length partitions are compared.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    md5,
    pmod,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from nextbuy.llm.columns import doc_id_from_key, document_key, bind_once, text_or_empty
from nextbuy.llm.components import connected_components
from nextbuy.operators.joins import lookup_join
from nextbuy.scratch import spool

# Articles, auxiliaries and other stopwords in English, German, French and Spanish.
ANCHORS = (
    *"a an and are be for from had has have in is it of that the this to was were will with".split(),
    *"auf das dem den der die ein eine für ist mit nicht sich und von zu".split(),
    *"dans de des du est et la le les pas pour que qui un une".split(),
    *"con del el en las los para por se una y".split(),
)

_WORD = r"[\p{L}\p{M}\p{N}]++"

# Floating-point tolerance, so that rounding error in a mathematically integer bound can't drop a match.
_EPSILON = 1e-9

_INITIAL_PARTNER_COUNT = 4
_PARTNER_GROWTH_FACTOR = 16


def spot_signatures(
    text: Column | str = "text",
    anchors: Sequence[str] = ANCHORS,
    chain: int = 2,
    distance: int = 1,
) -> Column:
    """Return the sorted, distinct 64-bit signature hashes of the full text.

    A signature takes every ``distance``-th non-anchor word after its anchor until it has ``chain`` words or the text
    ends. Case and punctuation are ignored. If a text yields no signatures, every word is used as an anchor so that
    texts in other languages don't all match each other. Null text or text with no words yields an empty array.
    """

    def hash_signature(anchor: Column, chain_words: Column, start: Column) -> Column:
        return xxhash64(
            anchor,
            *[
                get(chain_words, start + step * distance - 1)
                for step in range(1, chain + 1)
            ]
        )

    def extract_signatures(words: Column) -> Column:
        anchor_positions = array_compact(
            transform(words, lambda word, pos: when(word.isin(*anchors), pos))
        )

        def hash_anchor_chains(content_words: Column) -> Column:
            def hash_chain_at(pos: Column, num_prior_anchors: Column) -> Column:
                start = pos - num_prior_anchors
                return when(
                    start + distance <= size(content_words),
                    hash_signature(words[pos], content_words, start),
                )

            return array_compact(transform(anchor_positions, hash_chain_at))

        fallback_hashes = transform(
            words, lambda word, pos: hash_signature(word, words, pos + 1)
        )
        anchor_hashes = bind_once(
            F.filter(words, lambda word: ~word.isin(*anchors)), hash_anchor_chains
        )
        return bind_once(
            anchor_hashes,
            lambda hashes: when(size(hashes) > 0, hashes).otherwise(fallback_hashes),
        )

    all_words = regexp_extract_all(lower(text_or_empty(text)), lit(_WORD), 0)
    return sort_array(array_distinct(bind_once(all_words, extract_signatures)))


def fingerprint(signatures: Column | str) -> Column:
    """Format a signature set as a comma-separated string of 16-digit hex values."""
    return lower(
        array_join(
            transform(signatures, lambda value: lpad(F.hex(value), 16, "0")), ","
        )
    )


def length_partition(length: Column, threshold: float) -> Column:
    """Return a set's length partition. Sets whose similarity reaches ``threshold`` are at most one partition apart."""
    return floor(log(greatest(length, lit(1))) / (_EPSILON - math.log(threshold)))


def pruned_jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if it is below ``threshold``. Two empty sets score 1.

    The intersection is computed only if the length partitions are at most one apart and the size ratio allows the
    similarity to reach the threshold.
    """
    min_size = least(size(left), size(right))
    max_size = greatest(size(left), size(right))
    is_pruned = (min_size == 0) | (min_size < threshold * max_size - _EPSILON)
    if threshold:
        is_pruned = (
            length_partition(max_size, threshold)
            > length_partition(min_size, threshold) + 1
        ) | is_pruned

    def compute_similarity(intersection_size: Column) -> Column:
        jaccard = intersection_size / (min_size + max_size - intersection_size)
        return when(jaccard >= threshold, jaccard).otherwise(0.0)

    similarity = bind_once(size(array_intersect(left, right)), compute_similarity)
    return when(max_size == 0, 1.0).when(is_pruned, 0.0).otherwise(similarity)


def _build_inverted_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``list`` and ``node`` rows, with one posting list per signature and pair of adjacent length partitions.

    Uses prefix filtering: similar sets must share a signature that is among the rarest of both, so only those are
    indexed. Signatures that occur in a single set are skipped.
    """
    entries = signature_sets.select(
        "node",
        size("signatures").alias("length"),
        explode("signatures").alias("signature"),
    )
    frequencies = (
        entries.groupBy("signature")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        desc("frequency"), "signature"
    )
    prefix_entries = (
        lookup_join(entries, frequencies, "signature", "inner")
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") >= threshold * col("length") - _EPSILON)
    )
    partition = length_partition(col("length"), threshold)
    postings = prefix_entries.withColumn(
        "partition", explode(array(partition, partition + 1))
    )
    return postings.select(xxhash64("partition", "signature").alias("list"), "node")


def _verify_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct (``node``, ``partner``) candidate pairs whose Jaccard similarity reaches ``threshold``."""
    lookup = signature_sets.select("node", "signatures")
    joined = lookup_join(
        lookup_join(pairs.distinct(), lookup, "node", "inner"),
        lookup.toDF("partner", "theirs"),
        "partner",
        "inner",
    )
    return joined.filter(
        pruned_jaccard(col("signatures"), col("theirs"), threshold) > 0
    ).select("node", "partner")


def _find_component_roots(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Compute the ``connected_components`` of all similar pairs, skipping verification of already connected pairs.

    Each iteration compares the nodes outside the component of a posting list's head (its smallest node) with the next,
    larger slice of that list. A group of near-duplicates merges into one component within an iteration or two, so only
    nodes that stay outside it are compared with the entire list.
    """
    index = spool(_build_inverted_index(signature_sets, threshold))
    list_stats = (
        index.groupBy("list")
        .agg(F.min("node").alias("head"), count("*").alias("size"))
        .filter("size > 1")
    )
    list_position = pmod(col("node.key"), 2**40) / 2**40 * col("size")
    postings = spool(
        lookup_join(index, list_stats, "list", "inner").select(
            "list", "head", "node", list_position.alias("turn")
        )
    )

    roots = signature_sets.select("node", col("node").alias("root")).limit(0)
    slice_start, slice_end = 0, _INITIAL_PARTNER_COUNT
    while not postings.filter(col("turn") >= slice_start).isEmpty():
        with_roots = lookup_join(
            lookup_join(postings, roots, "node"),
            roots.toDF("head", "head_root"),
            "head",
        )
        with_roots = with_roots.withColumns(
            {
                "root": coalesce("root", "node"),
                "head_root": coalesce("head_root", "head"),
            }
        )
        current_slice = with_roots.filter(
            (col("turn") >= slice_start) & (col("turn") < slice_end)
        )
        partners = current_slice.selectExpr(
            "list", "node AS partner", "root AS partner_root"
        )
        pairs = lookup_join(
            with_roots.filter("root != head_root"), partners, "list", "inner"
        ).filter("root != partner_root")
        roots = connected_components(
            roots.union(
                _verify_pairs(
                    pairs.select("node", "partner"), signature_sets, threshold
                )
            )
        )
        slice_start = slice_end
        slice_end = slice_end * _PARTNER_GROWTH_FACTOR
    return roots


def cluster_by_spot_signatures(
    docs: DataFrame, threshold: float = 0.8, **options
) -> DataFrame:
    """Cluster near-duplicates, returning each row's ``doc_id`` and ``class_id`` (the smallest id in its cluster).

    Clusters are exactly the connected components of all pairs with a similarity of at least ``threshold``. Identical
    signature sets are deduplicated into one node, and candidates come from an inverted index with length and prefix
    filtering.

    Null texts and texts with no words form one cluster, duplicate rows are preserved, and other columns are ignored.
    ``options`` are passed to ``spot_signatures``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    fingerprints = docs.select(
        document_key().alias("document"), spot_signatures(**options).alias("signatures")
    )
    fingerprints = spool(
        fingerprints.withColumn("digest", md5(array_join("signatures", ",")))
    )
    by_digest = fingerprints.groupBy("digest")
    signature_sets = spool(
        by_digest.agg(
            F.min("document").alias("node"), first("signatures").alias("signatures")
        )
    )
    roots = _find_component_roots(signature_sets, threshold)
    clusters = signature_sets.join(roots, "node", "left").select(
        "digest", doc_id_from_key(coalesce("root", "node")).alias("class_id")
    )
    return lookup_join(fingerprints, clusters, "digest", "inner").select(
        doc_id_from_key(col("document")).alias("doc_id"), "class_id"
    )
