"""Vectorised tokenization and 64-bit hashing of tokens and n-grams for batches of texts."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bayledger.llm.arrays import (
    get_bytes_and_offsets,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    to_binary_array,
)

SPACE = ord(" ")
OTHER, DIGIT, MARK, LETTER, IDEOGRAPH = range(5)

# Odd multiplier shared by all polynomial hashes.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Scripts written without spaces, where each character is treated as a token.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")


class CharacterBatch(NamedTuple):
    """The concatenated code points of a batch of texts, with one space after each text."""

    points: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray


def _classify_code_point(code_point: int) -> int:
    category = unicodedata.category(chr(code_point))[0]
    if category == "L":
        is_unspaced = unicodedata.name(chr(code_point), "").startswith(
            _UNSPACED_SCRIPTS
        )
        return IDEOGRAPH if is_unspaced else LETTER
    return {"N": DIGIT, "M": MARK}.get(category, OTHER)


def normalize_characters(texts: pa.Array, form: str) -> CharacterBatch:
    """Return the code points of ``texts`` after Unicode ``form`` normalization and case folding."""
    strings = texts.to_numpy(zero_copy_only=False)
    normalized = [unicodedata.normalize(form, text).casefold() for text in strings]
    code_points = np.frombuffer(
        " ".join([*normalized, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    frequencies = np.bincount(code_points)
    class_lookup = np.zeros(len(frequencies), np.uint8)
    class_lookup[frequencies > 0] = [
        _classify_code_point(point) for point in np.flatnonzero(frequencies)
    ]
    return CharacterBatch(
        code_points,
        class_lookup.take(code_points),
        lengths_to_offsets([len(text) + 1 for text in normalized]),
    )


class TokenBatch:
    """The tokens of a batch of texts, in order. ``counts`` holds the token count of each text."""

    def __init__(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        offsets: np.ndarray,
    ):
        # A token's hash is a difference of prefix sums, rescaled to be position-independent.
        size = len(code_points)
        powers = np.cumprod(np.broadcast_to(HASH_BASE, size + 1))
        self._sums = np.zeros(size + 1, np.uint64)
        np.multiply(
            code_points,
            powers[:-1],
            out=self._sums[1:],
            dtype=np.uint64,
            casting="unsafe",
        )
        np.cumsum(self._sums, out=self._sums)
        self._scales = powers[size - starts] * np.uint64(
            pow(int(HASH_BASE), 1 - size, 1 << 64)
        )
        self._starts, self._ends = starts, ends
        self.counts = np.diff(np.searchsorted(starts, offsets))

    def hashes(self, max_length: int | None = None) -> np.ndarray:
        """Hash each token, or its first ``max_length`` characters plus a truncation flag."""
        ends = (
            np.minimum(self._ends, self._starts + max_length)
            if max_length
            else self._ends
        )
        sums = (self._sums[ends] - self._sums[self._starts]) * self._scales
        return splitmix64(
            sums + (ends - self._starts + (ends < self._ends)).astype(np.uint64)
        )


def tokenize_normalized(texts: pa.Array) -> TokenBatch:
    """Split texts into alphanumeric tokens, ignoring case and surrounding punctuation."""
    code_points, char_classes, offsets = normalize_characters(texts, "NFKC")
    in_token = char_classes != OTHER
    is_joinable = in_token & (char_classes != IDEOGRAPH)
    joins_previous = np.zeros(len(code_points) + 1, dtype=bool)
    joins_previous[1:-1] = is_joinable[:-1] & is_joinable[1:]
    starts = np.flatnonzero(in_token & ~joins_previous[:-1])
    return TokenBatch(
        code_points, starts, np.flatnonzero(in_token & ~joins_previous[1:]) + 1, offsets
    )


def hash_whitespace_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the token hashes and the token count per text.

    ASCII letters are lowercased first. Exact results depend on these hashes, so XXH3 is used:
    polynomial hashes are vulnerable to crafted collisions.
    """
    content, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    content = np.insert(content, offsets[1:], SPACE)
    in_token = (content != SPACE) & ((content < ord("\t")) | (content > ord("\r")))
    boundaries = np.flatnonzero(np.diff(in_token, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    tokens = to_binary_array(content[in_token], ends - starts).dictionary_encode()
    vocabulary = tokens.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return hashes.take(tokens.indices.to_numpy()), counts


def grams(
    hashes: np.ndarray, counts: np.ndarray, pattern: tuple[int, ...] | range
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams defined by the ascending token offsets in ``pattern``, within each text.

    ``(0, 1, 2)`` gives trigrams and ``(0, 2)`` gives skip-bigrams. Returns the hashes in order
    and the n-gram count per text.
    """
    max_offset = pattern[-1]
    size = max(len(hashes) - max_offset, 0)
    combined = np.full(size, max_offset, np.uint64)
    for offset in pattern:
        combined *= HASH_BASE
        combined += hashes[offset : offset + size]
    text_indices = parent_indices(counts)
    within_text = text_indices[:size] == text_indices[max_offset : max_offset + size]
    return splitmix64(combined[within_text]), np.maximum(counts - max_offset, 0)
