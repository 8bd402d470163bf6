"""Test that the streaming BPE transducers match the ``tokenizers`` library."""

import json
import random
from itertools import count, islice, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_rows, get_executed_plan
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, string_array
from tritally.llm import bpe, word_stream
from tritally.llm.pieces import read_tokenizer
from tritally.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER

FRAGMENTS = [
    *" \n\t\r\x1c\x85  　́'.!7",
    *"a The 'll 'S ΣΑΣ İ é 日本 😀 </w> <|endoftext|> <|startoftext|> <|ENDOFTEXT|>".split(),
]
TEXTS = st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join))


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def codec_and_library(request):
    definition = read_tokenizer(request.param)
    return bpe.BytePairCodec(definition), Tokenizer.from_str(definition)


def reference_bpe_merge(word, merges):
    tokens = list(word)
    for pair in merges:
        i = 0
        while i < len(tokens) - 1:
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = ["".join(pair)]
            i += 1
    return tokens


@settings(deadline=None, max_examples=150, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_arbitrary_texts_match_reference_tokenizer(codec_and_library, texts):
    codec, reference = codec_and_library
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode_all(string_array(texts))
    assert [row.tolist() for row in ids] == expected
    assert codec.decode_all(ids).to_pylist() == [
        reference.decode(x, False) for x in expected
    ]


@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshr", "=-", "日本語"])
def test_words_longer_than_window_match_reference_tokenizer(codec_and_library, letters):
    codec, reference = codec_and_library
    window = codec.transducer.window
    for length in (window - 1, window, window + 1, 5 * window):
        word = "".join(random.Random(length).choices(letters, k=length))
        assert (
            list(codec.encode(word))
            == reference.encode(word, add_special_tokens=False).ids
        )


# Combining marks that compose or reorder, composable Hangul jamo and vowel signs, and long runs.
BOUNDARY_FRAGMENTS = [
    *"e\u0323\u0302\u0345\u0f73\u1100\u1161\u11a8\uac00\u09c7\u09be\u2000=\u0338",
    *(symbol * 15 for symbol in "a7 \n'é日\u0301"),
    *"' l s re".split(),
]


@settings(deadline=None, max_examples=600, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS + BOUNDARY_FRAGMENTS), min_size=8),
    st.integers(1, 20),
)
def test_encoding_is_independent_of_chunk_boundaries(
    codec_and_library, fragments, chunk_size
):
    (codec, reference), text = codec_and_library, "".join(fragments)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_stream, "CHUNK_CHARACTERS", chunk_size)
        assert (
            list(codec.encode(text))
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_unbounded_word_emits_tokens_after_one_window(codec_and_library):
    transducer = codec_and_library[0].transducer
    char_counter = count()
    assert len(list(islice(transducer("ab"[n % 2] for n in char_counter), 10))) == 10
    assert next(char_counter) == transducer.window


def test_lookahead_covers_cascading_merge_chain():
    letters = "abcdefgh"
    merges = [(letters[n], letters[n + 1]) for n in reversed(range(7))]
    assert (
        reference_bpe_merge(letters[:7], merges)[0]
        != reference_bpe_merge(letters, merges)[0]
    )
    assert bpe.sufficient_lookahead(merges) == 7


@pytest.mark.parametrize("seed", range(25))
def test_suffix_does_not_change_tokens_before_lookahead(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 4:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    transducer = bpe.MergeTransducer(
        {token: n for n, token in enumerate(tokens)}, merges
    )
    word = "".join(rng.choices(tokens, k=80))
    merged = reference_bpe_merge(word, merges)
    assert [tokens[n] for n in transducer(word)] == merged
    n_final = sum(np.cumsum(list(map(len, merged))) <= len(word) - transducer.lookahead)
    for suffix in product("ab", repeat=5):
        assert (
            reference_bpe_merge(word + "".join(suffix), merges)[:n_final]
            == merged[:n_final]
        )


def test_incremental_decoding_matches_batch_decoding(codec_and_library):
    codec, reference = codec_and_library
    random_byte_ids = random.Random(1).choices(range(300), k=2000)
    ids = np.array([*reference.encode("a😀 日本語").ids, 10**6, *random_byte_ids])
    decoder = codec.decoder()
    parts = [decoder.feed(ids[i : i + 1]) for i in range(len(ids))]
    assert "".join(parts) + decoder.finish() == reference.decode(ids.tolist(), False)


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="later merge"):
        bpe.sufficient_lookahead([("ab", "c"), ("a", "b")])
    definition = json.loads(read_tokenizer(BYTE_TOKENIZER)) | {"pre_tokenizer": None}
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(json.dumps(definition))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_encodes_and_decodes_every_row(spark, rows):
    reference = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    docs = create_corpus_df(spark, rows)
    expected = [
        (doc_id, reference.encode(text or "").ids, text or "")
        for doc_id, text, *_ in rows
    ]
    two_step_df = bpe.decode(bpe.encode(docs, BYTE_TOKENIZER), BYTE_TOKENIZER)
    for result in (two_step_df, bpe.encode_and_decode(docs, BYTE_TOKENIZER)):
        assert_rows(result.select("doc_id", "token_ids", "decoded"), expected)


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**6, 65],)], "token_ids array<int>"
    )
    assert_rows(bpe.decode(df, BYTE_TOKENIZER).select("decoded"), [("",), ("ab",)])


def test_round_trip_uses_single_udf_and_no_shuffle(spark):
    plan = get_executed_plan(
        bpe.encode_and_decode(
            create_corpus_df(spark, EDGE_CASE_ROWS[:5]), BYTE_TOKENIZER
        )
    )
    assert (plan.count("over_texts("), plan.count("Exchange")) == (1, 0)
