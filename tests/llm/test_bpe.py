from __future__ import annotations

import json
import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import executed_plan, collect_sorted
from tillhouse.llm import queries
from tillhouse.llm.bpe import BpeTokenizer
from tillhouse.llm.vocabulary import Vocabulary

TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "It's they'LL ''s x's1 12.5%  two  spaces \n\n x   \ny  ",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w> a</w>",
    "a" * 5001 + " " + "ab" * 700 + "!" * 333,
    "".join(random.Random(0).choices("etaoinshr", k=20_000)),
    " ".join(
        f"a{chr(code_point)}b {chr(code_point)} {chr(code_point)}"
        for code_point in range(0x900)
    ),
]


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary(tokenizer_file(request.param)), Tokenizer.from_file(
        tokenizer_file(request.param)
    )


def assert_tokenizers_match(
    tokenizer_pair: tuple[Vocabulary, Tokenizer], texts: list[str | None]
) -> None:
    vocabulary, reference = tokenizer_pair
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    actual_ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert actual_ids.to_pylist() == expected_ids
    assert vocabulary.decode(actual_ids).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected_ids
    ]


def test_edge_cases_match_reference_tokenizer(both):
    assert_tokenizers_match(both, TOKENIZER_EDGE_CASES)
    for text in EDGE_CASE_TEXTS:
        assert_tokenizers_match(both, [text])


@settings(deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text(" \n'sA1é.́ "), max_size=5))
def test_arbitrary_text_matches_reference_tokenizer(both, texts):
    assert_tokenizers_match(both, texts)


def test_fragments_split_at_unmergeable_boundaries(both):
    _, counts = both[0].fragments(pa.array(["the", "!\x01?"]))
    assert counts.tolist() == [1, 3]


def test_query_matches_reference_tokenizer_and_encodes_once(spark, small_dir):
    reference = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = []
    for doc_id, text in read_parquet_rows(small_dir, "documents", "doc_id", "text"):
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    result_df = queries.bpe_round_trip(spark, small_dir)
    assert collect_sorted(result_df) == sorted(expected)
    plan = executed_plan(result_df)
    assert plan.count("on_batch(text") == plan.count("ArrowEvalPython") == 1


def test_edge_case_rows_round_trip_losslessly(spark):
    tokenizer = BpeTokenizer(spark, tokenizer_file("byte_bpe_50k.json"))
    texts = [*TOKENIZER_EDGE_CASES, "twice", "twice", make_prose(0, 200_000)]
    docs = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    result = (
        tokenizer.decode(tokenizer.encode(docs)).select("text", "decoded").collect()
    )
    assert len(result) == len(texts) and all(
        (text or "") == decoded for text, decoded in result
    )
    assert tokenizer.decode(tokenizer.encode(make_documents(spark, []))).collect() == []


def test_rejects_unsupported_normalizer(tmp_path):
    config = json.loads(
        Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps({**config, "normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="NFKC"):
        Vocabulary(tmp_path / "other.json")
