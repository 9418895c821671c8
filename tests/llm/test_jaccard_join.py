from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ebbwatch.llm.components import connected_components
from ebbwatch.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from ebbwatch.llm.tiles import Tiling
from ebbwatch.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.support import assert_same_rows

# About six sets per tile, so that most similar pairs span different tiles.
SMALL_TILE_SIZE = 7000


@pytest.fixture(scope="module")
def rows():
    """Build near-duplicate clusters, a sliding-window chain, and a pair exactly at the threshold."""
    rng, texts = random.Random(1), []
    for length, n_copies in ((12, 10), (60, 70), (200, 30)):
        original = generate_text(rng, length).split()
        for _ in range(n_copies):
            edits = dict.fromkeys(
                rng.sample(range(length), rng.choice([0, 1, 1, 2, 4])),
                rng.choice("xyz"),
            )
            texts.append(
                " ".join(edits.get(i, word) for i, word in enumerate(original))
            )
    chain = generate_text(rng, 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += ["a b c d e f g h", "A B C\tD E F G H I", "two words", "TWO  words", "two"]
    rng.shuffle(texts)
    return [
        *((n, text, "a") for n, text in enumerate(texts)),
        (None, "two words", "a"),
        *make_edge_case_rows(),
    ]


def get_shingles(text):
    words = split_words(text)
    return frozenset(zip(*(words[offset:] for offset in range(min(5, len(words))))))


def is_near_duplicate(left, right):
    return bool(left) and 5 * len(left & right) >= 4 * (
        len(left) + len(right) - len(left & right)
    )


def find_connected_components(rows):
    """Group rows into components by brute force, sorting each by id with nulls last."""
    sets, labels = [get_shingles(text) for _, text, _ in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if is_near_duplicate(sets[i], sets[j]):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    groups = (
        [row for row, label in zip(rows, labels) if label == component]
        for component in set(labels)
    )
    return [sorted(group, key=lambda row: (row[0] is None, row[0])) for group in groups]


@pytest.mark.usefixtures("as_if_large")
def test_near_duplicate_groups_match_brute_force(spark, rows):
    expected = [
        (doc_id, len(get_shingles(text)), group[0][0], len(group))
        for group in find_connected_components(rows)
        for doc_id, text, _ in group
    ]
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), tile_weight=SMALL_TILE_SIZE),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    expected = with_extra_columns(group[0] for group in find_connected_components(rows))
    assert_same_rows(drop_near_duplicates(documents(spark, rows)), expected)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows):
    rows_with_id = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    )
    canonical_ids = {
        get_shingles(text): doc_id
        for doc_id, text, _ in rows_with_id
        if split_words(text)
    }
    expected = [
        (
            *sorted((canonical_ids[left], canonical_ids[right])),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(canonical_ids, 2)
        if is_near_duplicate(left, right)
    ]
    pairs_df, members_df = similar_pairs(
        documents(spark, rows_with_id), tile_weight=SMALL_TILE_SIZE
    )
    assert_same_rows(pairs_df, expected)
    assert_same_rows(
        members_df,
        [(n, canonical_ids.get(get_shingles(text), n)) for n, text, _ in rows_with_id],
    )


def test_large_cluster_is_split_across_tiles_without_cross_tile_comparisons(
    spark, monkeypatch
):
    text = generate_text(random.Random(2), 100)
    original_search = Tiling.search
    tile_counts = []

    def search_spy(tiling, tiled_df, *args):
        tile_counts.append(
            [
                row["count"]
                for row in tiled_df.groupBy("tile", "party").count().collect()
            ]
        )
        return original_search(tiling, tiled_df, *args)

    monkeypatch.setattr(Tiling, "search", search_spy)
    docs_df = documents(spark, [(n, f"{text} {n}", "a") for n in range(3000)])
    groups_df = near_duplicate_groups(docs_df, tile_weight=100_000)
    assert set(groups_df.select("component_id", "component_size").collect()) == {
        (0, 3000)
    }
    within_tile_counts, cross_tile_counts = tile_counts
    assert (
        max(within_tile_counts) < 200
        and sum(within_tile_counts) < 4500
        and not cross_tile_counts
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path_df = spark.range(59).select(F.col("id") * 37 % 60, (F.col("id") + 1) * 37 % 60)
    star_df = spark.range(100, 300).select("id", F.lit(200).cast("long"))
    roots_df = connected_components(
        path_df.union(star_df).toDF("one", "another"), materialize
    )
    assert_same_rows(
        roots_df,
        [*((n, 0) for n in range(1, 60)), *((n, 100) for n in range(101, 300))],
    )
