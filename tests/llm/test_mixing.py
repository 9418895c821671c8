from __future__ import annotations

import random
from collections import Counter

import pytest

from ebbwatch.llm.mixing import MixSettings, mix_sources, plan_mix
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows

RECIPE = MixSettings((3, 1, 2), scale=1.5, max_epochs=2)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot", "hot", "hot", "Z", "～", "～", None]
    base_rows = [
        (n, generate_text(rng, rng.randint(1, 900)), rng.choice(sources))
        for n in range(300)
    ]
    return [
        *base_rows,
        *make_edge_case_rows(),
        *[(7, generate_text(rng, 997), "copies")] * 50,
    ]


def count_words_by_source(rows):
    word_counts = Counter()
    for _, text, source, *_ in rows:
        word_counts[source] += len(split_words(text))
    return word_counts


def compute_expected_targets(rows):
    sizes = count_words_by_source(rows)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source in weights
            if words_per_weight * weights[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.mark.usefixtures("as_if_large")
def test_plan_matches_source_budgets_regardless_of_order_and_partitioning(spark, rows):
    plan = plan_mix(documents(spark, rows), RECIPE).collect()
    targets = compute_expected_targets(rows)
    assert_same_rows(
        [row[:2] for row in plan], [(n, len(split_words(text))) for n, text, _ in rows]
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert (source_rows[0].target, source_rows[0].source_size) == pytest.approx(
            (target, sum(r.size for r in source_rows))
        )
        assert sum(row.taken for row in source_rows) == int(target + 0.5)
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert (
            max(epochs) <= min(2, min(epochs) + 1)
            and sum(n_epochs % 1 > 0 for n_epochs in epochs) <= 1
        )
    assert_same_rows(
        plan_mix(documents(spark, rows[::-1]).repartition(5), RECIPE), plan
    )


def test_mixed_word_counts_match_source_budgets(spark, rows):
    mixed_rows = mix_sources(documents(spark, rows), RECIPE).collect()
    original_rows = set(rows)
    budgets = {
        source: int(target + 0.5)
        for source, target in compute_expected_targets(rows).items()
    }
    assert count_words_by_source(mixed_rows) == Counter(budgets)
    assert {row[3:] for row in mixed_rows} == {tuple(CONFLICTING_COLUMNS)}
    truncated_rows = [row for row in mixed_rows if row[:3] not in original_rows]
    assert len({row.source for row in truncated_rows}) == len(truncated_rows) > 0
    for row in truncated_rows:
        assert any(
            n == row.doc_id and (text or "").startswith(row.text) for n, text, _ in rows
        )


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    rows = [(1, "a b c", "books"), (2, "d e", None), (3, "f " * 50, "spam")]
    settings = MixSettings({"books": 1, None: 1}, max_epochs=3)
    assert_same_rows(
        mix_sources(documents(spark, rows, clashing=False), settings), rows[:2] * 3
    )
