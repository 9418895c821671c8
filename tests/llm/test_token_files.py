from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ebbwatch.llm import tokenizing
from ebbwatch.llm.token_files import TokenFiles, write_token_files
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.mark.parametrize(
    "name, end_id, width", [("word_bpe_49k", 1, 16), ("byte_bpe_50k", 70_000, 17)]
)
def test_token_ids_round_trip_in_order_and_support_random_access(
    spark, tmp_path, name, end_id, width
):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rows = [
        *(
            (n, generate_text(rng, rng.randint(0, 200)), "a")
            for n in rng.sample(range(20_000), 200)
        ),
        *make_edge_case_rows(),
    ]
    write_token_files(
        documents(spark, rows), str(tmp_path), get_tokenizer_path(name), end_id
    )
    files = TokenFiles.open(spark, str(tmp_path))
    stored_rows = sorted(files.documents().collect(), key=lambda row: row.start)
    ids_per_doc = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    expected = [
        (n, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for n, text, _ in rows
    ]
    assert_same_rows(
        [(row.doc_id, token_ids) for row, token_ids in zip(stored_rows, ids_per_doc)],
        expected,
    )
    assert stored_rows == sorted(
        stored_rows, key=lambda row: (row.doc_id is None, row.doc_id or 0)
    )
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [len(token_ids) for token_ids in ids_per_doc]
    ).tolist()

    all_ids = np.concatenate(ids_per_doc)
    n_bytes, n_blocks = files.blocks.selectExpr(
        "sum(length(payload))", "count(*)"
    ).first()
    assert files.width == width and 0 <= n_bytes - len(all_ids) * width / 8 < n_blocks
    for start, stop in [
        (0, 1),
        (5, 5),
        (1237, 40_001),
        (len(all_ids) - 3, len(all_ids) + 9),
    ]:
        assert files.read(start, stop).tolist() == all_ids[start:stop].tolist()
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            documents(spark, []), str(tmp_path), get_tokenizer_path(name), end_id
        )


def test_cached_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "_KNOWN_WORDS", 150)
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k"))
    encoder = tokenizing.CachingEncoder(tokenizer.to_str())
    fragments = [*"  \n\t\v\x1c\x85\xa0́ \0ΣİßeA1'.😀", "'s", "ll", "<|endoftext|>"]
    assert encoder.works_by_word
    for _ in range(40):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(30)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            [len(token_ids) for token_ids in expected],
        )
