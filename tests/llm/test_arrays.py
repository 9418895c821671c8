"""The array code that runs inside tasks, against plain Python."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import blocks
from ebbwatch.llm.bit_packing import min_bit_width, pack_ids, unpack_ids
from ebbwatch.llm.count_tree import GROUPS, CountTree
from ebbwatch.llm.quality import FourierFeatures, QualitySettings, fit_isotonic_curve
from ebbwatch.llm.segments import maximal_segments
from ebbwatch.llm.text_statistics import compute_statistics
from ebbwatch.llm.words import TextBytes, pieces

TEXTS = st.lists(
    st.none() | st.text("ab \n\té\0\x1c\x85", max_size=30), min_size=1, max_size=8
)


@settings(max_examples=200)
@given(TEXTS)
def test_words_get_equal_hashes_exactly_if_they_are_equal(texts):
    text = TextBytes(pa.array(["skipped", *texts], pa.string())[1:])
    spans = text.runs()
    expected = [(each or "").encode().split() for each in texts]
    assert spans.counts.tolist() == [len(words) for words in expected]
    words = sum(expected, [])
    hashes = text.hashes(spans.starts, spans.ends).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@settings(max_examples=100)
@given(TEXTS)
def test_pieces_cover_every_text_once(texts):
    assert [
        text
        for piece in pieces(pa.array(texts, pa.string()), 150)
        for text in texts[piece]
    ] == texts


@settings(max_examples=100)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_packed_counts_come_back(values):
    packed = blocks.pack(np.array(values, np.uint64))
    assert blocks.unpack(packed).view(np.uint64).tolist() == values


@pytest.mark.parametrize("width", [1, 3, 8, 15, 16, 17, 31, 32])
def test_ids_take_exactly_their_bits_and_any_range_comes_back(width):
    ids = np.append(
        np.random.default_rng(width).integers(2**width, size=18), 2**width - 1
    )
    packed = pack_ids(ids, width)
    as_number = sum(int(value) << (place * width) for place, value in enumerate(ids))
    assert packed == as_number.to_bytes(-(-len(ids) * width // 8), "little")
    for start, stop in combinations(range(len(ids) + 1), 2):
        assert (
            unpack_ids(packed, width, start, stop).tolist() == ids[start:stop].tolist()
        )
    assert (min_bit_width(2**width), min_bit_width(2**width + 1)) == (width, width + 1)
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(ids + 1, width)


def test_maximal_segments_equal_their_recursive_definition():
    def by_definition(scores, low, high):
        spans = [
            (sum(scores[a:b]), a, b) for a, b in combinations(range(low, high + 1), 2)
        ]
        best, first, end = max(spans, default=(0, 0, 0))
        if best <= 0:
            return []
        found = (first, end - 1, pytest.approx(best))
        return [
            *by_definition(scores, low, first),
            found,
            *by_definition(scores, end, high),
        ]

    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.uniform(0.1, 5) if rng.random() < 0.3 else -1 for _ in range(30)]
        peaks = [(place, score) for place, score in enumerate(scores) if score > 0]
        assert maximal_segments(peaks, -1) == by_definition(scores, 0, len(scores))


def test_the_tree_returns_exactly_the_sets_within_the_bound_of_summed_minima():
    rng = np.random.default_rng(2)
    bases = [rng.integers(-(2**62), 2**62, size) for size in (1, 8, 60, 70, 3000)]
    sets = [
        np.sort(base[rng.random(len(base)) < 1.1 - 0.3 * rng.random()])
        for base in bases * 30
    ]
    sets = [members for members in sets if len(members)]
    sizes = np.array([len(members) for members in sets])
    tree = CountTree(sets, sizes, Fraction(4, 5))
    points = np.array(
        [np.bincount(members % GROUPS, minlength=GROUPS) for members in sets]
    )
    for probe in range(0, len(sets), 3):
        bound = np.minimum(points, points[probe]).sum(axis=1)
        within = set(
            np.flatnonzero(5 * bound >= 4 * (sizes + sizes[probe] - bound))
        ) - {probe}
        assert set(tree.candidates(probe)) == within
        for other in within:
            ours = set(sets[probe].tolist())
            theirs = set(sets[other].tolist())
            similarity = len(ours & theirs) / len(ours | theirs)
            assert tree.verify(probe, other) == (
                similarity if similarity >= 0.8 else None
            )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(3).normal(size=(20, 3))
    deviations = np.array([1, 2, 0.5])
    features = FourierFeatures.draw(
        np.ones(3), deviations, QualitySettings(20_000, bandwidth=2)
    )
    mapped = features(pa.array(points.tolist()))[:, :-1]
    squares = np.square((points[:, None] - points) / deviations).sum(axis=2)
    assert mapped @ mapped.T == pytest.approx(np.exp(-squares / 8), abs=0.03)


def test_isotonic_calibration_pools_bins_that_violate_the_order():
    knots, values = fit_isotonic_curve(
        [(3.0, 2, 2), (0.0, 4, 0), (1.0, 1, 1), (2.0, 3, 0)]
    )
    assert (knots.tolist(), values.tolist()) == ([0, 1.75, 3], [0, 0.25, 1])


def test_statistics_describe_each_text_by_itself():
    found = compute_statistics(pa.array(["Go 42 #\nGo 42 #\nend.", None, "", "Go"]))
    assert found.log_words.tolist() == pytest.approx(np.log([8, 1, 1, 2]))
    assert found.repeated_line_share.tolist() == pytest.approx([1 / 3, 0, 0, 0])
    assert found.repeated_word_share.tolist() == pytest.approx([3 / 7, 0, 0, 0])
    assert found.digit_share.tolist() == pytest.approx([4 / 21, 0, 0, 0])
    assert not np.column_stack(found)[1:3].any()
