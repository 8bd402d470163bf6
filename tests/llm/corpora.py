"""Small synthetic corpora for tests."""

import hashlib
import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import frame

SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "answer bucket copies count decoded digest features found held_out is_new key label lang_pred "
    "lookup_id name origin place profile rank row sample score secrets set_id size target "
    "text_hash token_ids weight ahead best buckets checksum collapsed group kept_0 n_words removed "
    "runs"
).split()


def random_text(
    seed: int, n_words: int, syllables: str = "ka ro mi te su la no pe di vo"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


LONG_TEXT = random_text(1, 40_000)
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "One", "en", "a"),
    (5, "oNE", "de", "b"),
    (6, "Été ÉTÉ straße 日本語 😀 İ x", "fr", "é"),
    (7, "été ÉTÉ straße 日本語 😀 İ x", "fr", ""),
    (8, LONG_TEXT, "en", "b"),
    (9, replace_random_words(LONG_TEXT, 30, 2), "en", "b"),
    (10, random_text(3, 50), "en", "a"),
    (10, random_text(3, 50), "en", "a"),
    (11, random_text(4, 50), "en", "a"),
    (11, random_text(5, 60), "en", None),
    (None, random_text(4, 50), "en", "b"),
    (None, random_text(6, 20), None, None),
    (None, None, None, None),
    (-(2**63), "12 + 34 = 46", "en", "a"),
    (2**63 - 1, "x" * 20_000, "en", "a"),
]


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a corpus DataFrame with extra columns whose names and types must not affect results."""
    conflicting_columns = {
        name: F.create_map(F.lit(1), F.lit("extra"))
        for name in CONFLICTING_COLUMN_NAMES
    }
    return frame(spark, rows, SCHEMA).withColumns(
        conflicting_columns | {"odd.name": F.lit(1)}
    )


def rows_from_texts(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)]


def string_array(texts: Iterable[str]) -> pa.Array:
    return pa.array(list(texts), pa.string())


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
