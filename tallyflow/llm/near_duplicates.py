"""Group near-duplicate documents using banded locality-sensitive hashing (LSH) and exact verification.

No step enumerates all pairs in a bucket, and bucket sizes are not capped:

1. Exact duplicates are linked to the document with the smallest id, and only that document is processed further.
2. Documents in a bucket are compared with the one with the smallest id. This resolves most buckets of any size.
3. If a bucket's remaining documents still span several components, those components are compared in tiles
   of bounded size, and each tile returns only the few edges that connect them. Large candidate groups, such as
   pages sharing boilerplate, are first pruned of documents that have too much unique text to match.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import build_list_array
from tallyflow.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
)
from tallyflow.llm.similarity import Similarity
from tallyflow.llm.skew import join_skewed
from tallyflow.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    map_blocks,
    map_groups,
    store,
    materialize_result,
)

# Approximate cap on documents per chunk, since even a short document takes a row and a column of a tile's matrix.
_DOCUMENTS_PER_CHUNK = 400
# Above this many chunks, counting a group's shingles is cheaper than replicating each document to one tile per chunk.
_MANY_CHUNKS_THRESHOLD = 16


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = 300_000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row; other columns are ignored.

    `component_id` is the smallest id in a connected component of near duplicates, and that document is kept. Null
    and blank texts have no shingles and are never linked. Rows with a null id are also never linked, and are kept
    with a null component. Rows that share an id are treated as one document, linked through any of their texts.
    Texts are never truncated. `tile_shingles` is the approximate number of shingles per chunk (one side of a tile)
    and does not affect the result.
    """

    def compute_groups() -> DataFrame:
        texts = documents.select(
            F.col("doc_id").cast("bigint").alias("node"), F.col("text").cast("string")
        )
        sketches = store(
            map_blocks(
                texts.withColumn("digest", F.unhex(F.sha2("text", 256))),
                partial(_sketch_block, similarity),
                "node bigint, digest binary, n_shingles bigint, buckets array<bigint>",
            )
        )
        components = _find_components(texts, sketches, similarity, tile_shingles)
        component = F.coalesce("component", "node")
        return sketches.join(components, "node", "left").select(
            F.col("node").alias("doc_id"),
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("node")).alias("kept"),
        )

    return materialize_result(documents.sparkSession, compute_groups)


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the original rows kept by `near_duplicate_groups`, deduplicated on non-null `doc_id`."""
    duplicate_ids = (
        near_duplicate_groups(documents, similarity)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    has_id = F.col("doc_id").isNotNull()
    deduplicated = (
        documents.filter(has_id)
        .join(duplicate_ids, "doc_id", "left_anti")
        .dropDuplicates(["doc_id"])
    )
    return documents.filter(~has_id).unionByName(deduplicated)


def _sketch_block(similarity: Similarity, block: pa.RecordBatch) -> Columns:
    shingle_counts, buckets = similarity.buckets(block["text"])
    return [
        block["node"],
        block["digest"],
        shingle_counts,
        build_list_array(np.full(len(block), similarity.bands), buckets.reshape(-1)),
    ]


def _find_components(
    texts: DataFrame, sketches: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    """Return `node` and `component` for documents with at least one edge."""
    eligible = sketches.filter(F.col("node").isNotNull() & (F.col("n_shingles") > 0))
    exact_duplicates = _link_to_min_node(eligible.select("digest", "node"), "digest")
    representatives = eligible.join(exact_duplicates, ["node", "digest"], "left_anti")
    members = _link_to_min_node(
        representatives.select(F.explode("buckets").alias("bucket"), "node"), "bucket"
    )

    candidate_nodes = members.select(
        F.explode(F.array("node", "parent")).alias("node")
    ).distinct()
    texts = store(texts.join(candidate_nodes, "node", "left_semi").distinct())
    verified_edges = _verify_pairs(
        members.select("node", "parent").distinct(), texts, similarity
    )
    components = connected_components(
        exact_duplicates.select("node", "parent").union(verified_edges)
    )

    unresolved = store(_find_unresolved_members(members, components))
    if unresolved.count() == 0:
        return components
    shingle_counts = eligible.groupBy("node").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    weight = F.greatest(
        F.col("n_shingles") / tile_shingles, F.lit(1 / _DOCUMENTS_PER_CHUNK)
    )
    unresolved = store(
        unresolved.join(shingle_counts, "node").withColumn("weight", weight)
    )
    group_members = _with_chunk_counts(unresolved)
    if not (
        large_groups := group_members.filter(
            F.col("outer_sides") > _MANY_CHUNKS_THRESHOLD
        )
    ).isEmpty():
        candidates = large_groups.join(
            _filter_candidate_nodes(large_groups, texts, similarity),
            "node",
            "left_semi",
        )
        pruned_groups = group_members.filter(
            F.col("outer_sides") <= _MANY_CHUNKS_THRESHOLD
        ).unionByName(candidates)
        group_members = _with_chunk_counts(
            store(pruned_groups.select(*unresolved.columns))
        )
    tiles = _tiles(group_members).join(texts, "node")
    component_edges = map_groups(
        tiles.drop("node"),
        ["crowd", "tile"],
        partial(_link_tile, similarity),
        EDGE_SCHEMA,
    )
    return connected_components(component_edges.union(components))


def _link_to_min_node(rows: DataFrame, key: str) -> DataFrame:
    """Add the minimum `node` for each key as `parent`, dropping self-links."""
    groups = rows.groupBy(key).agg(
        F.min("node").alias("parent"), F.count("*").alias("size")
    )
    duplicate_keys = store(groups.filter(F.col("size") > 1))
    joined = join_skewed(
        rows, duplicate_keys.drop("size"), key, "node", sizes=duplicate_keys
    )
    return store(joined.filter(F.col("node") != F.col("parent")))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate pairs whose texts are near duplicates."""

    def verify_block(block: pa.RecordBatch) -> Columns:
        return (
            block.select(["node", "parent"])
            .filter(similarity.holds(block["text"], block["parent_text"]))
            .columns
        )

    text_pairs = join_skewed(
        store(pairs), texts.toDF("parent", "parent_text"), "parent", "node"
    ).join(texts, "node")
    return map_blocks(text_pairs, verify_block, EDGE_SCHEMA, BLOCK_BYTES // 2)


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return `crowd`, `node` and `component` for members of buckets that span multiple components.

    Buckets with the same minimum component are merged into one candidate group (`crowd`), so documents that
    collide in many bands are compared only once.
    """
    assignments = members.join(components, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    buckets = assignments.groupBy("bucket").agg(
        F.min("component").alias("crowd"),
        F.max("component").alias("last"),
        F.count("*").alias("size"),
    )
    unresolved = store(buckets.filter(F.col("crowd") != F.col("last")))
    group_members = join_skewed(
        assignments,
        unresolved.select("bucket", "crowd"),
        "bucket",
        "node",
        sizes=unresolved,
    )
    return group_members.select("crowd", "node", "component").distinct()


def _with_chunk_counts(members: DataFrame) -> DataFrame:
    """Add each candidate group's `heaviest` component and the number of bounded-weight chunks for it and the rest."""
    weights = members.groupBy("crowd", "component").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("size")
    )
    group_stats = store(
        weights.groupBy("crowd").agg(
            F.max_by("component", "weight").alias("heaviest"),
            F.ceil(F.max("weight")).alias("inner_sides"),
            F.ceil(F.sum("weight") - F.max("weight")).alias("outer_sides"),
            F.sum("size").alias("size"),
        )
    )
    return store(
        join_skewed(
            members, group_stats.drop("size"), "crowd", "node", sizes=group_stats
        )
    )


def _filter_candidate_nodes(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return nodes sharing enough shingles with all other components combined. Only these can link components."""

    def explode_shingles(block: pa.RecordBatch) -> Columns:
        text_indices, hashes = similarity.hashed_sets(block["text"])
        rows = block.select(["node", "component"]).take(text_indices)
        return [
            *rows.columns,
            np.bincount(text_indices)[text_indices],
            hashes.view(np.int64),
        ]

    documents = members.select("node", "component").distinct().join(texts, "node")
    schema = "node bigint, component bigint, set_size bigint, shingle bigint"
    shingles = store(map_blocks(documents, explode_shingles, schema))
    spans_components = F.min("component") != F.max("component")
    shingle_stats = shingles.groupBy("shingle").agg(
        spans_components.alias("shared"), F.count("*").alias("size")
    )
    shared = store(shingle_stats.filter("shared"))
    shared_by_node = join_skewed(
        shingles, shared.select("shingle"), "shingle", "node", sizes=shared
    ).groupBy("node")
    return shared_by_node.agg(
        (100 * F.count("*") >= similarity.percent * F.min("set_size")).alias("enough")
    ).filter("enough")


def _tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles so that every cross-component pair in a candidate group shares a tile.

    Each group is hash-partitioned into chunks, and a tile is a pair of chunks. Chunks of the heaviest component
    are never paired with each other, so a huge duplicate cluster with a few outliers takes linear work.
    """
    n_inner = F.col("inner_sides")
    n_outer = F.col("outer_sides")
    is_inner = F.col("component") == F.col("heaviest")
    chunk_id = F.when(
        is_inner, n_outer + F.pmod(F.xxhash64("node"), n_inner)
    ).otherwise(F.pmod(F.xxhash64("node"), n_outer))
    paired_chunks = F.sequence(
        F.lit(0), F.when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    replicated = (
        members.filter(n_outer > 0)
        .withColumn("side", chunk_id)
        .withColumn("facing", F.explode(paired_chunks))
    )
    return replicated.select(
        "crowd",
        F.sort_array(F.array("side", "facing")).alias("tile"),
        "node",
        "component",
    )


def _link_tile(similarity: Similarity, tile: pa.Table) -> Columns:
    return compute_star_edges(
        *similarity.links_between(
            tile["text"].combine_chunks(), tile["component"].to_numpy()
        )
    )
