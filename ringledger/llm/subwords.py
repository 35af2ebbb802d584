"""Tokenize texts into bags of words, and words into bags of hashed character n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 22
NUM_BUCKETS = 2**BUCKET_BITS
# The odd multiplier used in Fibonacci hashing: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
OUTER_PUNCTUATION_PATTERN = r"^[^\pL\pN]+|[^\pL\pN\pM]+$"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in reading order: ``distinct[word[i]]`` occurs in text ``text[i]``."""

    text: np.ndarray
    word: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split on whitespace, lowercase each word and strip its leading and trailing punctuation."""
        token_lists = pc.utf8_split_whitespace(texts)
        raw_tokens = pc.dictionary_encode(token_lists.flatten())
        lowercase_tokens = pc.utf8_lower(raw_tokens.dictionary)
        normalized_tokens = pc.dictionary_encode(
            pc.replace_substring_regex(lowercase_tokens, OUTER_PUNCTUATION_PATTERN, "")
        )
        word_ids = normalized_tokens.indices.to_numpy()[raw_tokens.indices.to_numpy()]
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32),
            token_lists.value_lengths().to_numpy(),
        )
        is_nonempty = (pc.binary_length(normalized_tokens.dictionary).to_numpy() > 0)[
            word_ids
        ]
        return cls(
            text_ids[is_nonempty], word_ids[is_nonempty], normalized_tokens.dictionary
        )


@dataclass(frozen=True)
class Subwords:
    """Hashed subwords: word ``word[i]`` has one in ``bucket[i]``, and word ``w`` has ``per_word[w]`` in total."""

    word: np.ndarray
    bucket: np.ndarray
    per_word: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Subwords":
        """Hash the n-grams of ``<word>``, plus the whole string if it exceeds the maximum n-gram length."""
        lengths = pc.utf8_length(words).to_numpy() + 2
        delimited_words = "".join(f"<{word}>" for word in words.to_pylist())
        code_points = np.frombuffer(delimited_words.encode("utf-32-le"), np.uint32)
        char_word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        ngram_word_ids = []
        buckets = []
        hashes = _mix_hash(code_points.astype(np.uint64))
        for n in range(2, NGRAM_LENGTHS.stop):
            hashes = _mix_hash(hashes[:-1] + code_points[n - 1 :])
            within_word = char_word_ids[: len(hashes)] == char_word_ids[n - 1 :]
            if n in NGRAM_LENGTHS:
                ngram_word_ids.append(char_word_ids[n - 1 :][within_word])
                buckets.append(_bucket(hashes[within_word]))

        # Use the sum of the hashes of a word's longest n-grams as the whole-word hash.
        word_hashes = np.zeros(len(words), np.uint64)
        np.add.at(word_hashes, ngram_word_ids[-1], hashes[within_word])
        long_word_ids = np.flatnonzero(lengths >= NGRAM_LENGTHS.stop).astype(np.int32)
        word_ids = np.concatenate([*ngram_word_ids, long_word_ids])
        subword_counts = np.maximum(np.bincount(word_ids, minlength=len(words)), 1)
        return cls(
            word_ids,
            np.concatenate([*buckets, _bucket(word_hashes[long_word_ids])]),
            subword_counts,
        )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values *= HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
