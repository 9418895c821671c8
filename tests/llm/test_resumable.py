from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from ebbwatch.llm.resumable import StepCheckpoints
from tests.support import assert_same_rows, get_sample_export_dir


def stop(*_):
    raise InterruptedError


def test_checkpoints_ignore_interrupted_attempts_and_reject_changed_inputs(
    spark, tmp_path
):
    source_path = tmp_path / "source.txt"
    checkpoint_dir = str(tmp_path / "steps")
    source_path.write_text("first")
    checkpoints = StepCheckpoints(spark, checkpoint_dir, [str(source_path)])
    with pytest.raises(InterruptedError):
        checkpoints.files(
            "numbers", lambda path: stop(spark.range(9).write.parquet(path))
        )
    assert_same_rows(checkpoints.table("numbers", lambda: spark.range(2)), [(0,), (1,)])
    assert (
        StepCheckpoints(spark, checkpoint_dir, [str(source_path)])
        .table("numbers", stop)
        .count()
        == 2
    )

    source_path.write_text("a second one")
    with pytest.raises(ValueError, match="other inputs"):
        StepCheckpoints(spark, checkpoint_dir, [str(source_path)])


def test_interrupted_build_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    data_dir = get_sample_export_dir("sf0.001")
    checkpoint_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline, "token_file_listing", stop)
        corpus_pipeline.build(spark, data_dir, checkpoint_dir)

    failing_stages = [(name, stop) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    stored_df = corpus_pipeline.build(spark, data_dir, checkpoint_dir).documents()
    mixed_df = spark.read.parquet(
        str(tmp_path / Path(checkpoint_dir, "mixing.done").read_text())
    )
    expected = corpus_pipeline.encode_to_token_files(
        spark, mixed_df, data_dir
    ).collect()
    assert expected
    assert_same_rows(
        stored_df.selectExpr("doc_id", "start", "n_tokens", "crc32(ids)"), expected
    )
