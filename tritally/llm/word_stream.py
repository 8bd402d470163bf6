"""Streaming normalization and pre-tokenization of a text in chunks, even if it is one long word.

The ``tokenizers`` library uses over a hundred bytes of memory per input byte. Its steps look only a
few characters ahead, so buffering a few characters between chunks yields the same words as
processing the whole text. Only a run of combining marks is never split, because normalization may
reorder all of it.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

from tokenizers import Tokenizer

CHUNK_CHARACTERS = 16_384
# Exceeds a split pattern's lookahead, and covers the most characters that can compose into one.
_CONTEXT = 4


class WordStream:
    """Splits text into the words of a byte-level tokenizer.

    ``is_local`` means the tokenizer's steps are known to need only local context, so chunking is
    safe.
    """

    def __init__(self, steps: Tokenizer, is_local: bool) -> None:
        self._has_normalizer = steps.normalizer is not None
        self._normalize = (
            steps.normalizer.normalize_str if self._has_normalizer else str
        )
        self._split = steps.pre_tokenizer.pre_tokenize_str
        self._is_local = is_local

    def __call__(self, text: str) -> Iterator[Iterable[str]]:
        """Iterate over each word's symbols. Consume each word before advancing to the next."""
        if len(text) <= CHUNK_CHARACTERS or not self._is_local:
            return map(itemgetter(0), self._split(self._normalize(text)))
        words = groupby(self._fragments(text), itemgetter(0))
        return (
            chain.from_iterable(map(itemgetter(1), fragments)) for _, fragments in words
        )

    def _fragments(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield ``(word_index, fragment)`` pairs. A long word may span several fragments."""
        buffer, word_index = "", 0
        for chunk in self._normalized_chunks(text):
            buffer += chunk
            safe_end = max(len(buffer) - _CONTEXT, 0)
            for word, (start, end) in self._split(buffer):
                if end <= safe_end:
                    yield word_index, word
                    word_index += 1
                elif start + 2 * _CONTEXT <= safe_end:
                    # A long word is a run of one character class, so its buffered tail continues it.
                    safe_end -= _CONTEXT
                    yield word_index, word[: len(buffer[start:safe_end].encode())]
                else:
                    safe_end = min(start, safe_end)
            buffer = buffer[safe_end:]
        yield from enumerate(map(itemgetter(0), self._split(buffer)), word_index)

    def _normalized_chunks(self, text: str) -> Iterator[str]:
        start = n_merged = 0
        while start < len(text):
            stop, next_n_merged = start + CHUNK_CHARACTERS, 0
            while (
                stop < len(text)
                and (next_n_merged := self._absorbed_at(text, stop)) is None
            ):
                stop += 1
            yield self._normalize(text[start:stop])[n_merged:]
            start, n_merged = stop, next_n_merged

    def _absorbed_at(self, text: str, boundary: int) -> int | None:
        """Count the characters after ``boundary``, such as whitespace, that merge into earlier ones.

        Returns None if the text cannot be split there, because the following characters may change
        how the preceding ones are normalized.
        """
        if not self._has_normalizer:
            return 0
        before = text[max(boundary - _CONTEXT, 0) : boundary]
        after = text[boundary]
        if unicodedata.combining(unicodedata.normalize("NFD", after)[0]):
            return None
        left, right, joined = map(self._normalize, (before, after, before + after))
        return len(left) + len(right) - len(joined) if joined.startswith(left) else None
