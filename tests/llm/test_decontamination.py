from __future__ import annotations

import random
import re

import pytest

from ebbwatch.llm.decontamination import (
    decontaminate,
    find_benchmark_matches,
    flag_contaminated,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def items():
    rng = random.Random(1)
    base_items = [
        (size, generate_text(rng, size), None)
        for size in (2, 3, 4, 5, 9, 14, 20, 21, 37, 60, 300)
    ]
    return [
        *base_items,
        base_items[5],
        (None, generate_text(rng, 12), None),
        (98, None, None),
        (99, "?!", None),
    ]


@pytest.fixture(scope="module")
def rows(items):
    """Build documents of varying length, ending in a benchmark item truncated by 0-3 words."""
    rng = random.Random(2)
    excerpts = [
        (text or "").split()[: -n_dropped or None]
        for _, text, _ in items
        for n_dropped in range(4)
    ]
    texts = [
        f"{generate_text(rng, rng.choice([0, 40, 3000]))} {' -- '.join(excerpt).upper()}"
        for excerpt in excerpts
    ]
    injected_rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    return [
        *injected_rows,
        injected_rows[20],
        (None, f"{items[6][1]} " * 2000, "a"),
        *make_edge_case_rows(),
    ]


def shingles(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(width))))


def find_contained_items(text, items):
    doc_shingles = {width: shingles(text, width) for width in (3, 4, 5)}
    for item_id, item_text, _ in set(items):
        width = max(
            (width for width in doc_shingles if shingles(item_text, width)),
            default=None,
        )
        if width and 5 * len(
            (item_shingles := shingles(item_text, width)) & doc_shingles[width]
        ) >= 4 * len(item_shingles):
            yield item_id, len(item_shingles & doc_shingles[width]) / len(item_shingles)


@pytest.mark.usefixtures("as_if_large")
def test_benchmark_search_matches_brute_force(spark, rows, items):
    expected = [
        (n, *match)
        for n, text, _ in set(rows)
        for match in find_contained_items(text, items)
    ]
    assert 0.8 in {containment for *_, containment in expected}
    benchmark_df = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    assert_same_rows(
        find_benchmark_matches(documents(spark, rows), benchmark_df), expected
    )


def test_preserves_clean_rows_sharing_an_id_with_contaminated_rows(spark, rows, items):
    clean_rows = [row for row in rows if not any(find_contained_items(row[1], items))]
    benchmark_df = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    assert_same_rows(
        decontaminate(documents(spark, rows), benchmark_df),
        with_extra_columns(clean_rows),
    )


def test_empty_benchmark_flags_no_documents(spark):
    benchmark_df = documents(spark, []).withColumnRenamed("doc_id", "item_id")
    flags_df = flag_contaminated(documents(spark, make_edge_case_rows()), benchmark_df)
    assert_same_rows(
        flags_df, [(doc_id, False, 0, 0.0) for doc_id, *_ in make_edge_case_rows()]
    )
