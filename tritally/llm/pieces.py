"""Cached tokenization that encodes each distinct piece of text once.

Word-based tokenizers start a new word wherever whitespace follows a visible character. Texts are
split into pieces at these boundaries. Most pieces repeat, so only a small fraction of them need to
be passed to the tokenizer.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from tritally.llm.arrays import Ragged, lengths_to_offsets, mix64

# Dimensions of the per-process cache. Each slot holds a piece, its length and its token ids.
_SLOT_BITS = 21
_SLOT_BYTES = 16
_SLOT_IDS = 10

# The split pattern of word-level vocabularies: contractions, words, digits and punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Tokenizer steps that always end a word where whitespace begins.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
# Steps that never use context across such a boundary.
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file as a JSON string. Bare file names resolve against ``TOKENIZER_DIR``."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_text(encoding="utf-8")


def get_preprocessing_steps(definition: dict) -> list[dict]:
    """Return a tokenizer's normalizers and pre-tokenizers, in order."""

    def flatten(step: dict | None) -> list[dict]:
        if step is None or step["type"] != "Sequence":
            return [step] if step else []
        children = step.get("normalizers") or step.get("pretokenizers") or []
        return [leaf for child in children for leaf in flatten(child)]

    return flatten(definition["normalizer"]) + flatten(definition["pre_tokenizer"])


def splits_on_whitespace(definition: dict) -> bool:
    def matches_any(step: dict, patterns: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == pattern[key] for key in pattern)
            for pattern in patterns
        )

    def consumes_whitespace(token: dict) -> bool:
        return token["rstrip"] or any(map(str.isspace, token["content"]))

    steps = get_preprocessing_steps(definition)
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _LOCAL_STEPS) for step in steps)
        and all(step["type"] != "ByteLevel" for step in steps[:-1])
        and not any(map(consumes_whitespace, definition["added_tokens"]))
    )


def _piece_offsets(texts: Ragged) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or newlines after a visible character."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    last_bytes = (
        data[after_multibyte - 2].astype(np.uint16) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(last_bytes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _to_padded_matrix(rows: Ragged, width: int, dtype: np.dtype) -> np.ndarray:
    """Convert ragged rows to a zero-padded matrix. Rows longer than ``width`` become all zeros."""
    lengths = rows.lengths * (rows.lengths <= width)
    matrix = np.zeros((len(rows), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = rows.values[
        np.repeat(lengths > 0, rows.lengths)
    ]
    return matrix


class PieceEncoder:
    """Produces the same token ids as ``encode`` on whole texts, caching the ids of short pieces.

    The cache is fixed-size and direct-mapped: each piece hashes to one slot and evicts the existing
    entry. If the tokenizer is not known to split on whitespace, each text is treated as one piece.
    """

    def __init__(
        self,
        tokenizer_json: str,
        max_token_id: int,
        encode: Callable[[list[str]], Ragged],
    ) -> None:
        self._may_cut = splits_on_whitespace(json.loads(tokenizer_json))
        self._encode = encode
        self._keys = np.zeros((2**_SLOT_BITS, _SLOT_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (2**_SLOT_BITS, _SLOT_IDS), np.min_scalar_type(max_token_id)
        )
        self._n_ids = np.zeros(2**_SLOT_BITS, np.uint8)

    def __call__(self, texts: pa.Array) -> Ragged:
        """Return the 32-bit token ids of each text."""
        text_bytes = Ragged.of_bytes(texts)
        boundaries = (
            _piece_offsets(text_bytes)
            if self._may_cut
            else np.unique(text_bytes.offsets)
        )
        pieces = Ragged(text_bytes.values, boundaries).to_binaries().dictionary_encode()
        ids, positions = self._packed_ids(pieces.dictionary)
        packed = Ragged.of_bytes(ids.take(positions.take(pieces.indices)))
        text_offsets = packed.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        return Ragged(packed.values.view(np.int32), text_offsets // 4)

    def _packed_ids(self, pieces: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Encode distinct, non-empty pieces.

        Returns a binary array of packed token ids and the position of each piece in that array.
        """
        piece_bytes = Ragged.of_bytes(pieces)
        lengths = np.minimum(piece_bytes.lengths, _SLOT_BYTES).astype(np.uint8)
        keys = np.column_stack(
            [_to_padded_matrix(piece_bytes, _SLOT_BYTES - 1, np.uint8), lengths]
        )
        keys = keys.view(np.uint64)
        slots = (mix64(mix64(keys[:, 0]) + keys[:, 1]) >> 64 - _SLOT_BITS).view(
            np.int64
        )
        is_hit = (self._keys[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        n_cached_ids = self._n_ids[slots[hits]]
        cached_ids = self._ids[slots[hits]][
            np.arange(_SLOT_IDS) < n_cached_ids[:, None]
        ]
        encoded = self._encode(
            pieces.take(misses).cast(pa.large_string()).to_numpy(False).tolist()
        )

        cacheable = np.flatnonzero(
            (lengths[misses] < _SLOT_BYTES) & (encoded.lengths <= _SLOT_IDS)
        )
        write_slots, first_idx = np.unique(slots[misses[cacheable]], return_index=True)
        self._keys[write_slots] = keys[misses[cacheable[first_idx]]]
        self._ids[write_slots] = _to_padded_matrix(encoded, _SLOT_IDS, self._ids.dtype)[
            cacheable[first_idx]
        ]
        self._n_ids[write_slots] = encoded.lengths[cacheable[first_idx]]

        all_ids = Ragged(
            np.concatenate([cached_ids, encoded.values], dtype=np.int32),
            lengths_to_offsets(np.concatenate([n_cached_ids, encoded.lengths])),
        )
        positions = np.argsort(np.concatenate([hits, misses]), kind="stable")
        return all_ids.to_binaries(), pa.array(positions, pa.int32())
