"""An exact n-gram Jaccard self-join using R-trees over count vectors.

1. Shingles are counted across the corpus. Sets with too few shared shingles are pruned, and
   identical sets are deduplicated (`build_shingle_sets`, `_deduplicate_sets`).
2. The remaining sets are partitioned into tiles of bounded size (`tiles`).
3. Each tile is indexed as an R-tree of count vectors, probed by its own sets and those routed from
   other tiles. Pairs that pass the overlap bound are verified on their shingles (`count_tree`).

When computing groups, already connected pairs skip verification, so the cost of a large cluster of
near duplicates is linear in its size rather than quadratic.

Each row is treated as a separate document, even if its id is null or duplicated. Texts that are
null or have no words never match, not even identical ones. Other columns are ignored, and empty
input produces empty output.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.components import connected_components
from ebbwatch.llm.count_tree import CountTree
from ebbwatch.llm.documents import broadcast_if_small, key_documents
from ebbwatch.llm.shingle_sets import SimilaritySettings, build_shingle_sets
from ebbwatch.llm.tiles import Tiling
from ebbwatch.llm.workers import release_worker_memory
from ebbwatch.sources.scratch import Materializer, materialize, short_lived_tables

# About 8 MB of shingles, and at most a thousand sets.
TILE_WEIGHT = 1_000_000

_CLASSES = (
    "node long, tile long, home boolean, before long, label long, class_size long"
)
_PAIRS = pa.schema(
    {"left": pa.int64(), "right": pa.int64(), "similarity": pa.float64()}
)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row.

    Groups are connected components of the similarity graph, identified by their smallest `doc_id`
    (null only if all ids are null). `tile_weight` sets the tree size and does not affect the result.
    """
    return _assign_components(docs, similarity, tile_weight).select(
        "key.doc_id", "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return the row with the smallest `doc_id` in each connected component, unchanged."""
    groups = _assign_components(docs, similarity, tile_weight)
    keyed_docs = key_documents(docs)
    duplicate_keys = materialize(
        groups.filter(~F.col("is_first")).select("key").distinct()
    )
    # A retained row shares its key with its exact duplicates, so restore one after the anti join.
    keys_to_restore = materialize(
        groups.filter("is_first").join(duplicate_keys, "key", "left_semi").select("key")
    )
    restored = keyed_docs.join(
        broadcast_if_small(keys_to_restore), "key", "left_semi"
    ).dropDuplicates(["key"])
    return (
        keyed_docs.join(broadcast_if_small(duplicate_keys), "key", "left_anti")
        .union(restored)
        .select("doc.*")
    )


def similar_pairs(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_weight: int = TILE_WEIGHT,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets and map each document to its set.

    A set is represented by the smallest `doc_id` among its documents.

    Returns:
        The unique pairs as `left_id`, `right_id` and `similarity`, and a mapping with the `doc_id`
        and `representative_id` of each row of `docs`.
    """
    with short_lived_tables(docs.sparkSession) as store:
        sets = build_shingle_sets(docs, similarity, store)
        distinct_sets = store(_deduplicate_sets(sets))
        tiling = Tiling(distinct_sets, similarity, tile_weight, store)
        singleton_cols = {
            "label": F.col("node"),
            "class_size": F.lit(1),
            "probe": F.lit(True),
        }
        home_nodes = store(tiling.seats.filter("home").withColumns(singleton_cols))
        cross_tile_nodes = tiling.visits(home_nodes)
        edges = tiling.search(
            home_nodes.select(cross_tile_nodes.columns)
            .withColumn("party", F.lit(-1))
            .union(cross_tile_nodes),
            partial(_find_tile_pairs, similarity),
            "left long, right long, similarity double",
        ).distinct()

        fingerprint_groups = distinct_sets.select(
            "fingerprint", F.col("node").alias("group")
        )
        members, group_stats = _group_by_fingerprint(sets, fingerprint_groups, store)
        representatives = group_stats.select("group", "component_id")
        left = representatives.toDF("left", "one")
        right = representatives.toDF("right", "two")
        pairs = edges.join(left, "left").join(right, "right")
        id_cols = F.least("one", "two").alias("left_id"), F.greatest(
            "one", "two"
        ).alias("right_id")
        membership = members.join(representatives, "group").select(
            "key.doc_id", F.col("component_id").alias("representative_id")
        )
        return materialize(pairs.select(*id_cols, "similarity")), materialize(
            membership
        )


def _assign_components(
    docs: DataFrame, similarity: SimilaritySettings, tile_weight: int
) -> DataFrame:
    with short_lived_tables(docs.sparkSession) as store:
        sets = build_shingle_sets(docs, similarity, store)
        distinct_sets = store(_deduplicate_sets(sets))
        roots = _find_component_roots(
            Tiling(distinct_sets, similarity, tile_weight, store), similarity, store
        )
        release_worker_memory(docs.sparkSession)
        fingerprint_groups = store(
            distinct_sets.join(roots, "node", "left").select(
                "fingerprint", F.coalesce("root", "node").alias("group")
            )
        )
        members, group_stats = _group_by_fingerprint(sets, fingerprint_groups, store)
        is_first = (F.col("row") == F.col("first_row")).alias("is_first")
        return materialize(
            members.join(group_stats, "group").select(
                "key", "n_shingles", "component_id", "component_size", is_first
            )
        )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    candidate_sets = sets.filter(F.col("n_shared") > 0).drop("key")
    return candidate_sets.dropDuplicates(["fingerprint"]).withColumnRenamed(
        "row", "node"
    )


def _find_component_roots(
    tiling: Tiling, similarity: SimilaritySettings, store: Materializer
) -> DataFrame:
    """Return the connected component `root` of each `node` assigned to a tile."""
    merge = partial(_merge_labels, similarity)
    assignments = tiling.seats.withColumns(
        {"label": F.col("node"), "probe": F.lit(True)}
    )
    local_labels = store(tiling.search(assignments, merge, _CLASSES))
    home_nodes = local_labels.filter("home").select(
        "node", "tile", "label", "class_size"
    )

    cross_tile_nodes = tiling.visits(home_nodes).withColumns(
        {"home": F.lit(False), "scout": F.lit(False)}
    )
    cross_tile_labels = local_labels.filter(~F.col("home")).union(
        tiling.search(cross_tile_nodes, merge, _CLASSES)
    )
    # A node's labels in its home tile and in any other tile belong to the same component.
    new_label = F.col("label").alias("new")
    relabeled = cross_tile_labels.filter(F.col("label") != F.col("before")).select(
        "node", new_label
    )
    components = connected_components(
        relabeled.join(home_nodes, "node").select("label", "new"), store
    )
    return home_nodes.join(components.toDF("label", "root"), "label", "left").select(
        "node", F.coalesce("root", "label").alias("root")
    )


def _group_by_fingerprint(
    sets: DataFrame, fingerprint_groups: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return rows with their fingerprint's `group` (a singleton if unmatched), and group stats."""
    members = store(
        sets.join(fingerprint_groups, "fingerprint", "left").select(
            "key", "row", "n_shingles", F.coalesce("group", "row").alias("group")
        )
    )
    sort_key = F.struct(F.col("key.doc_id").isNull(), "key", "row")
    group_stats = members.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id"),
        F.count("*").alias("component_size"),
        F.min(sort_key)["row"].alias("first_row"),
    )
    return members, store(group_stats)


def _build_count_tree(similarity: SimilaritySettings, tile: pa.Table) -> CountTree:
    sets = [np.sort(shingles.values.to_numpy()) for shingles in tile["shared"]]
    return CountTree(sets, tile["n_shingles"].to_numpy(), similarity.fraction)


def _merge_labels(similarity: SimilaritySettings, tile: pa.Table) -> pa.Table:
    """Give connected sets one label, preferring their first `scout` row's so that tiles agree."""
    tile = tile.sort_by([("scout", "descending"), ("label", "ascending")])
    tree = _build_count_tree(similarity, tile)
    labels = tile["label"].to_numpy()
    _, first_indices, label_indices = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_indices[label_indices]
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        candidates = tree.candidates(probe)
        while len(candidates := candidates[roots[candidates] != roots[probe]]):
            if tree.verify(probe, candidates[0]):
                new_root, old_root = sorted((roots[probe], roots[candidates[0]]))
                roots[roots == old_root] = new_root
            candidates = candidates[1:]
    passthrough_cols = {name: tile[name] for name in ("node", "tile", "home")}
    sizes = np.bincount(roots)[roots]
    return pa.table(
        {
            **passthrough_cols,
            "before": labels,
            "label": labels[roots],
            "class_size": sizes,
        }
    )


def _find_tile_pairs(similarity: SimilaritySettings, tile: pa.Table) -> pa.Table:
    tree = _build_count_tree(similarity, tile)
    nodes = tile["node"].to_pylist()
    is_probe = tile["probe"].to_numpy()
    edges = [
        dict(zip(_PAIRS.names, (*sorted((nodes[probe], nodes[candidate])), jaccard)))
        for probe in np.flatnonzero(is_probe)
        for candidate in tree.candidates(probe)
        if (candidate > probe or not is_probe[candidate])
        and (jaccard := tree.verify(probe, candidate))
    ]
    return pa.Table.from_pylist(edges, _PAIRS)
