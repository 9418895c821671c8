from __future__ import annotations

import os
import platform
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from ebbwatch.llm import jaccard_join, token_files
from ebbwatch.llm.workers import release_worker_memory
from tests.llm.corpus import documents


def get_rss_bytes(pid):
    return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
        "SC_PAGE_SIZE"
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="measures glibc's allocator"
)
def test_idle_workers_return_freed_memory_to_os(spark):
    def fragment_heap(batches):
        chunks = [b"x" * size for size in [32_000] * 2000]
        # Keep a few chunks referenced so the allocator cannot trim the heap automatically.
        os.survivors = chunks[49::50]
        for _ in batches:
            yield pa.record_batch({"pid": [os.getpid()]})

    [[pid]] = (
        spark.range(1, numPartitions=1).mapInArrow(fragment_heap, "pid long").collect()
    )
    rss_before = get_rss_bytes(pid)
    release_worker_memory(spark)
    assert rss_before - get_rss_bytes(pid) > 40_000_000


def test_memory_intensive_operators_release_worker_memory(spark, tmp_path, monkeypatch):
    docs_df = documents(spark, [(1, "a b c", "s"), (2, "a b c", "s")])
    mock_release = Mock()
    monkeypatch.setattr(jaccard_join, "release_worker_memory", mock_release)
    monkeypatch.setattr(token_files, "release_worker_memory", mock_release)
    assert (
        jaccard_join.drop_near_duplicates(docs_df).count()
        == mock_release.call_count
        == 1
    )

    tokenizer_path = str(tmp_path / "tokenizer.json")
    Tokenizer(WordLevel({"?": 0}, unk_token="?")).save(tokenizer_path)
    token_files.write_token_files(
        docs_df, str(tmp_path / "tokens"), tokenizer_path, end_id=1
    )
    assert mock_release.call_count == 2
