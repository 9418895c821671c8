"""Test the quality and toxicity models on synthetic low-quality and toxic text."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ebbwatch.llm.model_files import load_model, save_model
from ebbwatch.llm.quality import QualityModel, fit_quality_model
from ebbwatch.llm.toxicity import ToxicityModel
from ebbwatch.llm.toxicity_training import fit_toxicity_model
from tests.llm.corpus import (
    documents,
    labels,
    make_edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_by_key

INSULTS = ["zorgnak", "quibblet", "wexxo"]
EDGE_CASE_LABELS = [
    (None, 1),
    (9002, None),
    (9001, 1),
    (9001, 0),
    (9003, 0),
    (9004, 7),
    (123456, 1),
]


def junk(rng):
    words = generate_text(rng, rng.randint(20, 200)).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * len(words))]
    )


def generate_toxic_text(rng, n_words):
    words = generate_text(rng, n_words).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def test_quality_model_generalizes_to_unseen_texts(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, rng.randint(20, 200)) if n % 4 else junk(rng), "a")
        for n in range(400)
    ]
    labels_df = labels(
        spark, "quality", [(n, int(n % 4 > 0)) for n in range(250)] + EDGE_CASE_LABELS
    )
    docs_df = documents(spark, rows + make_edge_case_rows())
    model = fit_quality_model(docs_df, labels_df)
    expected = [row for row in rows[250:] if row[0] % 4]
    assert_same_rows(
        model.keep_good(documents(spark, rows[250:])), with_extra_columns(expected)
    )

    scores = docs_df.select("text", model.score(F.col("text"))).collect()
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_models_return_default_scores_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    text_col = F.col("text")
    quality_col = fit_quality_model(docs_df, labels(spark, "quality", [])).score(
        text_col
    )
    toxicity_col = fit_toxicity_model(docs_df, labels(spark, "toxic", [])).scan(
        text_col
    )
    assert docs_df.select(quality_col, toxicity_col).collect() == [
        (0.5, (0.0, []))
    ] * len(rows)


@pytest.fixture(scope="module")
def toxicity(spark):
    """Fit a toxicity model on data where 60 toxic near-duplicates share the benign word `teapot`."""
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, 80) if n % 5 else generate_toxic_text(rng, 80), "a")
        for n in range(500)
    ]
    base_text = f"teapot {generate_toxic_text(rng, 300)}"
    near_duplicates = [(n, f"{base_text} {n}", "a") for n in range(1000, 1300, 5)]
    label_rows = [
        (n, int(n % 5 == 0)) for n, *_ in rows + near_duplicates
    ] + EDGE_CASE_LABELS
    return fit_toxicity_model(
        documents(spark, rows + near_duplicates + make_edge_case_rows()),
        labels(spark, "toxic", label_rows),
    )


def classify_texts(spark, model, texts):
    docs_df = documents(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    findings_by_id = collect_by_key(
        docs_df.select("doc_id", model.scan(F.col("text")).alias("finding")),
        "doc_id",
        "finding",
    )
    return [findings_by_id[doc_id] for doc_id in range(len(texts))]


def test_flags_unseen_toxic_texts_without_false_positives(spark, toxicity):
    rng = random.Random(9)
    clean = [
        *(generate_text(rng, 150) for _ in range(100)),
        *(text for _, text, _ in make_edge_case_rows()),
    ]
    toxic = [
        *(generate_toxic_text(rng, 80) for _ in range(50)),
        "Such ZORGNAKKERY, you quibblets!",
    ]
    findings = classify_texts(spark, toxicity, [*clean, "teapot teapot teapot", *toxic])
    assert [finding.score >= 0.5 for finding in findings] == [False] * (
        len(clean) + 1
    ) + [True] * len(toxic)
    assert all(bool(finding.passages) == (finding.score >= 0.5) for finding in findings)


def test_returns_character_offsets_of_all_toxic_passages_in_long_text(spark, toxicity):
    rng = random.Random(4)
    passages = ["Zorgnak, “wexxo” 😀 quibblet", "wexxo é wexxo zorgnak"]
    text = f"{generate_text(rng, 9000)} {passages[0]}. {generate_text(rng, 9000)} {passages[1]}"
    [finding] = classify_texts(spark, toxicity, [text])
    assert [text[span.start : span.end] for span in finding.passages] == passages
    assert finding.score == pytest.approx(
        1 - min(span.p_value for span in finding.passages)
    )


def test_saved_models_round_trip_and_are_not_overwritten(spark, tmp_path, toxicity):
    rng, text_col = random.Random(5), F.col("text")
    rows = [
        (n, generate_toxic_text(rng, 60) if n % 2 else junk(rng), "a")
        for n in range(60)
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    quality = fit_quality_model(
        docs_df, labels(spark, "quality", [(n, n % 2) for n in range(60)])
    )
    quality_path = str(tmp_path / "quality.json")
    toxicity_path = str(tmp_path / "toxicity.json")
    save_model(spark, quality, quality_path)
    save_model(spark, toxicity, toxicity_path)
    with pytest.raises(FileExistsError):
        save_model(spark, toxicity, quality_path)
    with pytest.raises(ValueError, match="holds a QualityModel"):
        load_model(spark, ToxicityModel, quality_path)

    reloaded_scores_df = docs_df.select(
        load_model(spark, QualityModel, quality_path).score(text_col),
        load_model(spark, ToxicityModel, toxicity_path).scan(text_col),
    )
    assert (
        reloaded_scores_df.collect()
        == docs_df.select(quality.score(text_col), toxicity.scan(text_col)).collect()
    )
