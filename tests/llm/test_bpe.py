import json
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from batchload.llm import bpe
from batchload.llm.codec import TokenizerCodec
from batchload.llm.tasks import to_byte_buffers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    drop_null_ids,
    prose,
    with_edge_case_rows,
)
from tests.support import assert_rows, make_df

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_TEXT = (
    " it's <|endoftext|> 1234 a   b \n\n  ΟΔΟΣ ẹ́ '''s  <|startoftext|>x 😀 "
)


def get_tokenizer_path(name):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def rows():
    shared = EDGE_CASE_TEXT.join(prose(seed, 6) for seed in range(60))
    long_runs = "北京" * 400 + prose(7, 80) + " " * 200 + "z" * 900 + prose(8, 80)
    texts = [f"{prose(n, n)}{shared[n:]}{prose(n, 30)}" for n in range(1, 12)]
    return with_edge_case_rows(
        [*texts, shared, shared, long_runs, "a" + long_runs, prose(99, 500)]
    )


def assert_round_trip(spark, rows, path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    expected = []
    for doc_id, text in drop_null_ids(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), pack_token_ids(ids), tokenizer.decode(ids, False))
        )
    encoded_df = bpe.encode(
        documents(spark, rows), path, round_trip=True, chunk_bytes=64
    )
    assert_rows(encoded_df, expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_encoding_matches_full_text_encoding(spark, rows, name):
    assert_round_trip(spark, rows, get_tokenizer_path(name))


def test_repairs_chunk_boundaries_when_tokenizer_does_not_split_words(
    spark, rows, tmp_path
):
    config = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    config["truncation"] = {"max_length": 5, "strategy": "LongestFirst", "stride": 0}
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    assert_round_trip(spark, rows, str(tmp_path / "unsplit.json"))


def test_chunk_boundaries_are_independent_of_passage_offset(spark):
    passage = prose(0, 3_000)
    rows = [(n, f"{prose(n, 7 * n)} {passage} {prose(n, 20)}") for n in range(1, 6)]
    chunks = bpe.find_shared_chunks(documents(spark, rows)).collect()
    distinct_size = sum(map(len, {chunk.text for chunk in chunks}))
    assert 0.8 * len(passage) < distinct_size < 1.1 * len(passage)
    assert sum(len(chunk.text) for chunk in chunks) > 4.5 * distinct_size


def test_overfull_filter_does_not_change_token_ids(spark, rows, overfull_filters):
    assert_round_trip(spark, rows, get_tokenizer_path(TOKENIZER_FILES[0]))


def test_excludes_unshared_chunks_when_filter_is_overfull(spark, overfull_filters):
    rows = [(n, prose(max(n, 1), 3_000)) for n in range(6)]
    chunks_df = bpe.find_shared_chunks(documents(spark, rows))
    assert_rows(chunks_df.select("doc_id").distinct(), [(0,), (1,)])


def test_byte_level_ids_decode_to_original_text(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXT]
    tokenizer = Tokenizer.from_file(path)
    ids = [None if text is None else tokenizer.encode(text).ids for text in texts]
    rows = [
        (n, None if tokens is None else pack_token_ids(tokens))
        for n, tokens in enumerate(ids)
    ]
    encoded_df = make_df(spark, "doc_id bigint, ids binary", *rows)
    assert_rows(
        bpe.decode(encoded_df, f"file://{path}"),
        enumerate(text or "" for text in texts),
    )
    assert_rows(encoded_df.select("doc_id", bpe.unpack_ids("ids")), enumerate(ids))


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.encode(
            documents(spark, []), get_tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_per_word_encoding_matches_full_text_encoding(name):
    codec = TokenizerCodec(Path(get_tokenizer_path(name)).read_text())
    characters = st.sampled_from("   \n\t  ́'sΣİa1.\x1c") | st.characters(codec="utf-8")

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(st.lists(st.text(characters).map(str.encode), min_size=1, max_size=4))
    def assert_encodings_match(texts):
        per_word_ids = codec.encode_block(
            *to_byte_buffers(pa.array(texts, pa.binary()))
        )
        assert per_word_ids.to_pylist() == codec.encode(texts)

    assert_encodings_match()
