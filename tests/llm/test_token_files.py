"""Round-trip and corruption detection tests for token files. Corruption is injected deliberately."""

import io
import json
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.helpers import assert_rows, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    rows_from_texts,
    random_text,
    string_array,
)
from tests.llm.test_bpe import TEXTS
from tritally.llm import token_files
from tritally.llm.pieces import read_tokenizer
from tritally.llm.queries import BYTE_TOKENIZER
from tritally.llm.seekable import CorruptTokenFile, FrameReader, FrameWriter
from tritally.llm.token_files import TokenFiles


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))


def build_token_file(documents, id_bytes=2):
    stream = io.BytesIO()
    writer = FrameWriter(stream, id_bytes, level=3)
    for doc_id, token_ids in documents.items():
        writer.add(doc_id, np.array(token_ids))
    writer.finish()
    return stream.getvalue()


@settings(deadline=None, max_examples=100, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_piecewise_encoding_matches_full_text_encoding(library, texts):
    encoder, _ = token_files._get_encoder(read_tokenizer(BYTE_TOKENIZER))
    assert [x.tolist() for x in encoder(string_array(texts))] == [
        library.encode(x).ids for x in texts
    ]


def test_texts_are_not_split_when_tokenizer_adds_prefix_space():
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    texts = ["a b\nc", "", "d"]
    encoder, _ = token_files._get_encoder(json.dumps(config))
    assert [x.tolist() for x in encoder(string_array(texts))] == [
        tokenizer.encode(x).ids for x in texts
    ]


def test_standard_zstd_decompressor_reads_token_ids():
    content = build_token_file({5: [1, 2, 70_000], None: [3]}, id_bytes=4)
    reader = zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    )
    assert np.frombuffer(reader.read(), "<u4").tolist() == [1, 2, 70_000, 3]


def test_corrupt_frame_is_detected_and_other_frames_remain_readable():
    content = bytearray(build_token_file({1: [11, 12, 13], 2: [21, 22]}))
    content[content.index(b"\x0c\x00\x0d")] ^= 1
    reader = FrameReader(io.BytesIO(content), len(content))
    assert reader.read(1, 2).tolist() == [21, 22]
    with pytest.raises(CorruptTokenFile, match="checksum"):
        reader.read(0, 1)


@pytest.mark.parametrize("part", [slice(0, -1), slice(1, None), slice(0, 4)])
def test_truncated_file_is_rejected(part):
    content = build_token_file({1: [11, 12, 13]})[part]
    with pytest.raises(CorruptTokenFile):
        FrameReader(io.BytesIO(content), len(content))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_round_trip_returns_all_rows_in_doc_id_order(spark, tmp_path, library, rows):
    files = TokenFiles(spark, f"{tmp_path}/a folder é")
    files.write(
        create_corpus_df(spark, rows), BYTE_TOKENIZER, end_id=70_000, file_tokens=100
    )
    actual_rows = sorted_rows(files.read().select("start", "doc_id", "n_tokens", "ids"))
    documents = [
        (doc_id, np.frombuffer(token_bytes, "<u4").tolist())
        for _, doc_id, _, token_bytes in actual_rows
    ]
    expected = [
        (doc_id, [*library.encode(text or "").ids, 70_000]) for doc_id, text, *_ in rows
    ]
    assert sorted(documents, key=str) == sorted(expected, key=str)
    doc_ids = [doc_id for doc_id, _ in documents]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))
    lengths = [len(tokens) for _, tokens in documents]
    assert [(row[0], row[2]) for row in actual_rows] == list(
        zip([0, *accumulate(lengths)], lengths)
    )


def test_reads_only_requested_documents_from_committed_files(spark, tmp_path):
    docs_df = create_corpus_df(
        spark, rows_from_texts(random_text(n, 30) for n in range(200))
    )
    files = TokenFiles(spark, tmp_path).write(docs_df, BYTE_TOKENIZER, end_id=0)
    expected = [row for row in sorted_rows(files.read()) if row[0] in (1, 2, 150)]
    first_file = min(tmp_path.glob("*.zst"))
    (tmp_path / "tokens-of-a-lost-attempt.zst").write_bytes(first_file.read_bytes())
    first_file.write_bytes(bytes(20) + first_file.read_bytes()[20:])

    assert_rows(TokenFiles(spark, tmp_path).read([150, 2, 1, 999]), expected)
    with pytest.raises(PythonException, match="CorruptTokenFile"):
        files.read([0]).collect()
    with pytest.raises(FileExistsError):
        files.write(docs_df, BYTE_TOKENIZER, end_id=0)
