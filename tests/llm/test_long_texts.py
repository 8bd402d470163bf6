"""Tests that long texts without whitespace are tokenized exactly and with bounded memory overhead."""

import multiprocessing
import string
import zlib
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import string_array
from tritally.llm import bpe, token_files
from tritally.llm.pieces import read_tokenizer
from tritally.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER

PROC_STATUS_PATH = Path("/proc/self/status")
TEXT_BYTES = 1_000_000


def text_without_whitespace(n_bytes):
    """Return random Base64 characters followed by a single word of the same length."""
    rng = np.random.default_rng(1)
    base64 = string.ascii_letters + string.digits + "+/"
    alphabets = (
        np.frombuffer(symbols.encode(), np.uint8) for symbols in (base64, "etaoinshr")
    )
    return "".join(
        rng.choice(alphabet, n_bytes // 2).tobytes().decode() for alphabet in alphabets
    )


def peak_rss_bytes():
    return 1024 * int(PROC_STATUS_PATH.read_text().split("VmHWM:")[1].split()[0])


def measured_encoding(tokenizer, text):
    """Encode and decode a text, returning the token ID checksum and the increase in peak RSS."""
    definition = read_tokenizer(tokenizer)
    codec = bpe.shared_codec(definition)
    token_file_encoder, _ = token_files._get_encoder(definition)
    encode = codec.encode_all if tokenizer == WORD_TOKENIZER else token_file_encoder
    codec.decode_all(encode(string_array([text[:20_000]])))
    baseline_rss = peak_rss_bytes()
    ids = encode(string_array([text]))
    codec.decode_all(ids)
    return zlib.crc32(ids.values), peak_rss_bytes() - baseline_rss


@pytest.mark.skipif(
    not PROC_STATUS_PATH.exists(), reason="the peak memory is read from Linux's /proc"
)
@pytest.mark.parametrize(
    "tokenizer", [WORD_TOKENIZER, BYTE_TOKENIZER], ids=["bpe", "token files"]
)
def test_encodes_text_without_whitespace_in_bounded_memory(tokenizer):
    text = text_without_whitespace(TEXT_BYTES)
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as executor:
        future = executor.submit(measured_encoding, tokenizer, text)
        expected = Tokenizer.from_str(read_tokenizer(tokenizer)).encode(text).ids
    checksum, rss_increase = future.result()
    assert checksum == zlib.crc32(np.array(expected, np.int32))
    assert rss_increase < 20 * TEXT_BYTES
