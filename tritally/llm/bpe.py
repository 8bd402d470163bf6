"""Byte-pair encoding (BPE) and decoding with streaming transducers.

For a given merge list, appending a byte can only affect tokens within a bounded distance to its
left. The encoder computes this lookahead once, buffers at most a fixed multiple of it, and emits
all earlier tokens as final. The decoder buffers only an incomplete UTF-8 character. Neither
requires a shuffle.

Vocabularies are loaded from ``tokenizers`` files, and the output matches that library exactly. The
library handles normalization and pre-tokenization, so that its Unicode tables apply, but not
merging. Text is passed to it in chunks, so memory use stays close to the output size for any input.

See Berglund and van der Merwe, "Formalizing BPE tokenization", 2023.
"""

import codecs
import functools
import heapq
import json
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tritally.llm.arrays import Ragged
from tritally.llm.pieces import (
    PieceEncoder,
    get_preprocessing_steps,
    read_tokenizer,
    splits_on_whitespace,
)
from tritally.llm.tasks import map_texts, slices
from tritally.llm.word_stream import WordStream
from tritally.workers import ship_package

_DECODE_CHUNK_SIZE = 8192


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping of byte-level BPE.

    Printable bytes represent themselves. The rest use consecutive code points from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)
    }


def sufficient_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return a bound on how many trailing symbols of a word further input can retokenize.

    The merges applied to a word and to any extension of it agree to the left of some boundary.
    The boundary moves left by one token only when a rule merges that token with one beyond the
    boundary. Moving it again requires a later rule whose right side starts with that token. The
    bound is therefore the maximum total length of the left sides along any such chain of rules.

    This argument requires rules to apply in list order, so ``ValueError`` is raised if a rule uses
    a token produced by a later rule.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    longest_chain: dict[str, int] = {}
    for rank, (left, right) in enumerate(merges):
        if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) > rank:
            raise ValueError(f"merge {rank} uses a token that a later merge makes")
        prior_length = max(
            longest_chain.get(right[:end], 0) for end in range(1, len(right) + 1)
        )
        longest_chain[left] = max(longest_chain.get(left, 0), prior_length + len(left))
    return max(longest_chain.values(), default=0)


class MergeTransducer:
    """Converts the symbols of a word to token ids, using memory independent of word length."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Sequence[tuple[str, str]],
        end_of_word_suffix: str = "",
    ) -> None:
        self.lookahead = sufficient_lookahead(merges)
        # Sized so that a full window always contains a final token and few symbols are reprocessed.
        self.window = 4 * self.lookahead + max(map(len, vocabulary)) + 1
        self._vocabulary = vocabulary
        self._word_end = end_of_word_suffix
        self._rules = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(merges)
        }

    def __call__(self, word: Iterable[str]) -> Iterator[int]:
        symbols = iter(word)
        buffer = list(islice(symbols, self.window))
        while len(buffer) == self.window:
            # Defer the last symbol, since it takes the end-of-word suffix if the word ends here.
            stable_end = len(buffer) - 1 - self.lookahead
            finalized = [
                (token, end)
                for token, end in self._merge(buffer[:-1])
                if end <= stable_end
            ]
            yield from (token for token, _ in finalized)
            n_consumed = finalized[-1][1]
            buffer = [*buffer[n_consumed:], *islice(symbols, n_consumed)]
        if buffer:
            buffer[-1] += self._word_end
            yield from (token for token, _ in self._merge(buffer))

    def _merge(self, symbols: list[str]) -> list[tuple[int, int]]:
        """Apply merge rules by rank, left to right, and return ``(token id, end offset)`` pairs."""
        rules = self._rules
        tokens = [self._vocabulary[symbol] for symbol in symbols]
        heap = [
            (rules[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in rules
        ]
        heapq.heapify(heap)
        # The sentinel both follows the last token and, as index -1, precedes the first.
        tokens.append(None)
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens) - 1))
        while heap:
            rule, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if rules.get((tokens[pos], tokens[right])) != rule:
                continue
            tokens[pos], tokens[right] = rule[1], None
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if rule := rules.get((tokens[left], tokens[right])):
                    heapq.heappush(heap, (rule, left))
        return [
            (token, end) for token, end in zip(tokens, next_pos) if token is not None
        ]


class TextDecoder:
    """Incrementally decodes token ids to text.

    The only state is the leading separator to strip from the first token and up to three bytes of
    an incomplete character. Invalid UTF-8 is replaced with U+FFFD. Unknown ids are skipped.
    """

    def __init__(self, token_bytes: pa.Array, separator: bytes) -> None:
        self._spellings = token_bytes
        self._to_skip = len(separator)
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))].astype(
            np.int32, copy=False
        )
        data = self._spellings.take(valid_ids).buffers()[2]
        if not data:
            return ""
        n_skipped, self._to_skip = self._to_skip, 0
        return self._characters.decode(data[n_skipped:].to_pybytes())

    def finish(self) -> str:
        return self._characters.decode(b"", final=True)


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE tokenizer. Other types raise ``ValueError``."""

    def __init__(self, tokenizer_json: str) -> None:
        definition = json.loads(tokenizer_json)
        self._check(definition)
        model = definition["model"]
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self.transducer = MergeTransducer(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )

        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        preprocessor = Tokenizer.from_str(
            json.dumps(definition | {"model": empty_model})
        )
        self._words = WordStream(preprocessor, splits_on_whitespace(definition))
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # A tokenizer without a decoder outputs its tokens verbatim, separated by spaces.
        self._separator = b"" if definition["decoder"] else b" "
        alphabet = _byte_alphabet() if definition["decoder"] else {}
        token_to_id = model["vocab"] | self._added
        token_bytes = [b""] * (max(token_to_id.values()) + 1)
        for token, token_id in token_to_id.items():
            is_byte_level = all(symbol in alphabet for symbol in token)
            raw_bytes = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            )
            token_bytes[token_id] = self._separator + raw_bytes
        self._spellings = pa.array(token_bytes, pa.binary())
        self.encode_all = PieceEncoder(
            tokenizer_json, len(token_bytes) - 1, self.encode_each
        )

    @staticmethod
    def _check(definition: dict) -> None:
        model = definition["model"]
        decoder = definition["decoder"]
        step_types = [step["type"] for step in get_preprocessing_steps(definition)]
        if model["type"] != "BPE" or "ByteLevel" not in step_types:
            raise ValueError("expected a byte-level BPE tokenizer")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"the decoder {decoder['type']} is not supported")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            if model.get(option):
                raise ValueError(f"the model option {option} is not supported")
        for option in ("single_word", "lstrip", "rstrip", "normalized"):
            if any(token[option] for token in definition["added_tokens"]):
                raise ValueError(f"added tokens with {option} are not supported")

    def encode(self, text: str) -> Iterator[int]:
        """Yield the token ids of a text. Special tokens that appear in it map to their own ids."""
        for part in self._added_pattern.split(text):
            if part in self._added:
                yield self._added[part]
                continue
            for word in self._words(part):
                yield from self.transducer(word)

    def encode_each(self, texts: list[str]) -> Ragged:
        ids, offsets = array("i"), [0]
        for text in texts:
            ids.extend(self.encode(text))
            offsets.append(len(ids))
        return Ragged(np.frombuffer(ids, np.int32), np.array(offsets))

    def decoder(self) -> TextDecoder:
        return TextDecoder(self._spellings, self._separator)

    def decode_all(self, ids: Ragged) -> pa.Array:
        buffer, offsets = bytearray(), [0]
        for row in ids:
            decoder = self.decoder()
            for start in range(0, len(row), _DECODE_CHUNK_SIZE):
                buffer += decoder.feed(row[start : start + _DECODE_CHUNK_SIZE]).encode()
            buffer += decoder.finish().encode()
            offsets.append(len(buffer))
        decoded = Ragged(np.frombuffer(buffer, np.uint8), np.array(offsets))
        return decoded.to_binaries().cast(pa.string())


@functools.lru_cache(maxsize=1)
def shared_codec(tokenizer_json: str) -> BytePairCodec:
    """Return a per-process codec, so that all tasks in the process share its piece cache."""
    return BytePairCodec(tokenizer_json)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``token_ids`` column, without adding special tokens, truncating or padding.

    Every row is encoded independently, including duplicates and rows without an id. Null or empty
    text produces no tokens.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode_batch(texts: pa.Array) -> pa.Array:
        return shared_codec(tokenizer.value).encode_all(texts).to_lists()

    return docs.withColumn(
        "token_ids", map_texts(docs.sparkSession, encode_batch, "array<int>")
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column. Nulls and unknown ids are skipped."""
    ship_package(df.sparkSession)
    tokenizer = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(4 * Ragged.of_lists(batch).lengths):
                yield shared_codec(tokenizer.value).decode_all(
                    Ragged.of_lists(batch[row_slice])
                )

    return df.withColumn("decoded", decode_batches("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single Python UDF pass."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def round_trip(texts: pa.Array) -> pa.Array:
        codec = shared_codec(tokenizer.value)
        ids = codec.encode_all(texts)
        return pa.StructArray.from_arrays(
            [ids.to_lists(), codec.decode_all(ids)], ["ids", "text"]
        )

    result = map_texts(docs.sparkSession, round_trip, "ids array<int>, text string")
    return docs.withColumns({"token_ids": result["ids"], "decoded": result["text"]})
