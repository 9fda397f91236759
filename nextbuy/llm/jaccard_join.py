"""Self-join documents on the Jaccard similarity of their word n-gram sets, using MinHash LSH banding.

1. Each text yields a digest of its set and one bucket per band. Documents with equal sets collapse into a single node.
2. Nodes are shuffled by bucket. Buckets with the same minimum node key are verified as one group, so near duplicates,
   which share most buckets, have their sets shuffled only a few times.
3. Jaccard distance is a metric, so all sets within half the maximum distance of a large group's centroid are linked
   to each other. Such a clique is resolved in linear time, however many near duplicates it contains.
4. A set with too many n-grams that occur in no other set of a large group can't be linked to any of those sets, and is
   pruned from those groups. Documents that only share a long passage therefore also take linear time.
5. The rest of a group is split into blocks, and each pair of blocks is a tile that one task verifies on the full sets.
   A tile returns a link count and a local root for each node, never the pairs.
6. The local roots are merged into connected components.

Buckets, candidates and retained keys all grow with the corpus, so they use shuffle joins and are never broadcast.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from nextbuy.llm.columns import (
    doc_id_from_key,
    document_key,
    row_hash,
    unique_column_name,
)
from nextbuy.llm.components import connected_components
from nextbuy.llm.minhash import Banding, MinHasher, hash_ngrams
from nextbuy.llm.tiles import verify_tile
from nextbuy.llm.workers import apply_text_udf
from nextbuy.operators.joins import lookup_join, salted_lookup_join
from nextbuy.operators.ordering import top_k
from nextbuy.scratch import spool, temporary_spool

_NODE = "struct<place: long, key: long>"

# Number of sets sampled from a large group to choose its centroid by majority vote. A better centroid saves work but
# never changes the result.
_VOTERS = 15


@dataclass(frozen=True)
class JaccardSettings:
    """Documents are linked if their sets of ``gram_words``-word n-grams have a similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability, using at most ``max_hashes`` hashes. Pairs below the threshold are never linked. A block holds up to
    roughly ``block_sets`` sets or ``block_grams`` n-grams; these limits bound task memory and don't affect the result.
    """

    threshold: float = 0.8
    gram_words: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    block_sets: int = 1024
    block_grams: int = 1 << 21


def _compute_sketches(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each ``document`` key with the ``digest``, size and LSH ``buckets`` of its n-gram set."""
    hasher = MinHasher(
        Banding.for_recall(settings.threshold, settings.recall, settings.max_hashes)
    )

    def compute_sketch(text: bytes) -> tuple:
        ngrams = hash_ngrams(text, settings.gram_words)
        return (
            xxhash.xxh3_128_digest(ngrams.tobytes()),
            len(ngrams),
            hasher.buckets(ngrams),
        )

    sketch_col = apply_text_udf(
        compute_sketch, "digest binary, n_grams long, buckets array<long>"
    )
    return docs.select(
        document_key().alias("document"), sketch_col.alias("sketch")
    ).select("document", "sketch.*")


def _assign_lsh_groups(nodes: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return one row per node and LSH group, with the node's ``key`` and ``load`` and the group's ``leader``.

    ``seated`` is a bitmask of the bands that assign the node to that group.
    """
    members = nodes.select(
        "node.key", "n_grams", posexplode("buckets").alias("band", "bucket")
    )
    buckets = spool(
        members.groupBy("bucket")
        .agg(count("*").alias("size"), F.min("key").alias("leader"))
        .filter("size > 1")
    )
    max_load = settings.block_grams
    load = least(
        greatest("n_grams", lit(max_load // settings.block_sets)), lit(max_load)
    )
    return (
        salted_lookup_join(
            members,
            buckets.drop("size").hint("merge"),
            ["bucket"],
            buckets,
            ["key"],
            "inner",
        )
        .groupBy("leader", "key", load.alias("load"))
        .agg(bit_or(expr("shiftleft(1L, band)")).alias("seated"))
    )


def _build_candidate_sets(
    docs: DataFrame, nodes: DataFrame, memberships: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return each candidate node's ``grams`` and ``crowd``, the leader of its largest group that exceeds one block.

    Recomputing these sets is cheaper than storing the sets of all documents.
    """
    groups = memberships.groupBy("leader").agg(
        struct(F.sum("load").alias("load"), "leader").alias("group")
    )
    large_groups = groups.filter(col("group.load") > settings.block_grams)
    largest_groups = (
        lookup_join(memberships, large_groups, "leader")
        .groupBy("key")
        .agg(F.max("group")["leader"].alias("crowd"))
    )
    candidates = nodes.select("node.key", "node", "copies", "buckets").join(
        largest_groups.hint("merge"), "key"
    )
    texts = (
        docs.select(row_hash().alias("key"), "text")
        .join(candidates.hint("merge"), "key")
        .dropDuplicates(["key"])
    )
    ngrams = apply_text_udf(
        lambda text: hash_ngrams(text, settings.gram_words).view(np.int64),
        "array<long>",
    )
    return texts.withColumn("grams", ngrams).drop("text")


def _find_cliques(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes close enough to their large group's centroid to form a clique, identified by ``core``."""
    large_group_sets = sets.dropna(subset="crowd")
    sample = top_k(
        large_group_sets.select("crowd", "key", "grams"), ["crowd"], ["key"], _VOTERS
    )
    ngram_counts = (
        sample.select("crowd", explode("grams").alias("gram"))
        .groupBy("crowd", "gram")
        .count()
    )
    centroids = (
        ngram_counts.filter(col("count") > _VOTERS // 2)
        .groupBy("crowd")
        .agg(collect_list("gram").alias("centre"))
    )
    min_jaccard = (1 + threshold) / 2
    is_close = size(array_intersect("grams", "centre")) * (
        1 + min_jaccard
    ) > min_jaccard * (size("grams") + size("centre"))
    return (
        lookup_join(large_group_sets, centroids, "crowd", "inner")
        .filter(is_close)
        .selectExpr("key", "node", "copies", "crowd AS core")
    )


def _compute_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return lookup_join(cliques, totals, "core", "inner").selectExpr(
        "node", "root", "total - copies AS links"
    )


def _find_isolated_nodes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the large-group nodes that share too few n-grams with all other such nodes combined to link to any."""
    large_group_sets = sets.dropna(subset="crowd").withColumn("size", size("grams"))
    ngram_counts = (
        large_group_sets.select("key", "size", explode("grams").alias("gram"))
        .groupBy("gram")
        .agg(
            count("*").alias("holders"),
            F.min("key").alias("key"),
            F.min("size").alias("size"),
        )
    )
    unshared_counts = (
        ngram_counts.filter("holders = 1")
        .groupBy("key", "size")
        .agg(count("*").alias("unshared"))
    )
    return unshared_counts.filter(
        (col("size") - col("unshared")) / col("size") < threshold
    ).select("key")


def _assign_blocks(
    memberships: DataFrame,
    cliques: DataFrame,
    isolated_nodes: DataFrame,
    block_load: int,
) -> DataFrame:
    """Assign each group member a block (``own``) and the number of leading blocks to compare it with (``meets``).

    A group's largest clique fills its last blocks, which needn't be compared with each other. Isolated nodes are
    dropped from large groups but stay in small ones, because they weren't checked against those groups' other sets.
    """
    node_flags = cliques.select("key", "core").unionByName(
        isolated_nodes.withColumn("lone", lit(True)), allowMissingColumns=True
    )
    memberships = memberships.join(node_flags, "key", "left").fillna(False, "lone")
    subgroup_loads = memberships.groupBy("leader", "core", "lone").agg(
        F.sum("load").alias("load")
    )
    is_large = F.sum("load") > block_load
    retained_load = when(is_large, F.sum(when(~col("lone"), col("load")))).otherwise(
        F.sum("load")
    )
    largest_clique = F.max(when(col("core").isNotNull(), struct("load", "core")))
    clique_load = coalesce(largest_clique["load"], lit(0))
    layouts = subgroup_loads.groupBy("leader").agg(
        is_large.alias("large"),
        largest_clique["core"].alias("main_core"),
        ceil(clique_load / block_load).alias("core_blocks"),
        ceil((retained_load - clique_load) / block_load).alias("loose_blocks"),
    )
    retained = lookup_join(memberships, layouts, "leader", "inner").filter(
        "NOT (large AND lone)"
    )
    return retained.selectExpr(
        "key",
        "leader",
        "seated",
        "core",
        "if(core = main_core, loose_blocks + pmod(key, core_blocks), pmod(key, loose_blocks)) AS own",
        "if(core = main_core, loose_blocks, loose_blocks + core_blocks) AS meets",
    )


def _tile_links(sets: DataFrame, placed: DataFrame, threshold: float) -> DataFrame:
    """Replicate each set to its tiles and return the result of ``verify_tile`` for each tile."""
    own, other = col("own"), col("other")
    tiles = (
        sets.join(placed.filter("meets > 0").hint("merge"), "key")
        .withColumn("other", explode(sequence(lit(0), col("meets") - 1)))
        .withColumns(
            {
                "first": least(own, other),
                "second": greatest(own, other),
                "in_second": own > other,
            }
        )
        .drop("key", "crowd", "own", "meets", "other")
    )

    def verify(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, first_block, second_block = key
        return verify_tile(tile, first_block != second_block, threshold)

    return tiles.groupBy("leader", "first", "second").applyInArrow(
        verify, f"node {_NODE}, root {_NODE}, links long"
    )


def _cluster_documents(
    docs: DataFrame, settings: JaccardSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the sketches, and each ``digest``'s ``node``, ``copies``, cluster ``root`` and ``links`` to other sets."""
    sketches = spool(_compute_sketches(docs, settings))
    nodes = spool(
        sketches.groupBy("digest").agg(
            F.min("document").alias("node"),
            count("*").alias("copies"),
            first("n_grams").alias("n_grams"),
            first("buckets").alias("buckets"),
        )
    )
    memberships = spool(_assign_lsh_groups(nodes, settings))
    with temporary_spool(
        _build_candidate_sets(docs, nodes, memberships, settings)
    ) as sets:
        cliques = spool(_find_cliques(sets, settings.threshold))
        assignments = _assign_blocks(
            memberships,
            cliques,
            spool(_find_isolated_nodes(sets, settings.threshold)),
            settings.block_grams,
        )
        local_links = spool(
            _tile_links(sets, assignments, settings.threshold).union(
                _compute_clique_links(cliques)
            )
        )
    link_counts = local_links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(local_links.select("node", "root"))
    clusters = (
        nodes.select("digest", "node", "copies")
        .join(link_counts, "node", "left")
        .join(roots, "node", "left")
    )
    return sketches, clusters.withColumn("root", coalesce("root", "node")).fillna(
        0, "links"
    )


def jaccard_join(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and ``n_links``, the number of other rows it is linked to.

    A cluster is a connected component of the links. Its ``class_id`` is its smallest id, and is null only if all its
    ids are. A text shorter than one n-gram is linked to the texts with exactly the same words, so null, empty and
    blank texts form one cluster. Repeated rows count as duplicates of each other. Other columns are ignored.

    Exact duplicates, close near duplicates and distinct texts that share a passage take linear time. The cost is
    quadratic in group size only when a group's texts have little unique content yet aren't close to each other,
    and that work is distributed across tiles.
    """
    sketches, clusters = _cluster_documents(docs, settings)
    clusters = spool(clusters)
    sizes = clusters.select("digest", col("copies").alias("size"))
    return salted_lookup_join(
        sketches, clusters, ["digest"], sizes, ["document"], "inner"
    ).select(
        doc_id_from_key(col("document")).alias("doc_id"),
        doc_id_from_key(col("root")).alias("class_id"),
        (col("links") + col("copies") - 1).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each ``jaccard_join`` cluster, with all its columns.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    join_key = unique_column_name(docs, "_key")
    _, clusters = _cluster_documents(docs, settings)
    root_keys = clusters.filter(col("node") == col("root")).select(
        col("node.key").alias(join_key)
    )
    retained_docs = docs.withColumn(join_key, row_hash()).join(
        root_keys.hint("merge"), join_key, "left_semi"
    )
    return retained_docs.dropDuplicates([join_key]).drop(join_key)
