"""Cached tokenization with a ``tokenizers`` file, several times faster than encoding each text.

Most tokenizers split text at word boundaries before merging, and most words repeat. Texts are
therefore split at those boundaries, and each worker encodes each distinct piece once and caches the
ids. Plain words take a fast path straight to the tokenizer's model, since normalising and
pre-tokenizing them would cost more than merging. If any tokenizer step is not known to be safe for
splitting, whole texts are encoded instead, so the ids match the tokenizer's in both cases.
"""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bayledger.llm.arrays import get_bytes_and_offsets, lengths_to_offsets
from bayledger.llm.piece_cache import PieceCache

# Latin and Cyrillic letters, none of which combines with an adjacent character.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x180), *range(0x400, 0x460)]))
)
_TRAILING_PUNCTUATION = b".,;:!?)*&%$#"

# Tokenizer steps that never look across a split point. Only the relevant settings are listed.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL_CONFIG = {"type": "ByteLevel", "add_prefix_space": False}
_WORD_PRE_TOKENIZERS = (
    _BYTE_LEVEL_CONFIG | {"use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)

# As an extra check, the fast paths must reproduce the tokenizer's ids for this text.
_PROBE_TEXT = (
    "It's a  test, of cuts.\nNew \n\nlines;\tand tabs...\n Café, 12.5 x,y 'quoted.' 世界 end.) "
    "LOUD!! camelCase Straße\nİz слово "
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _is_ascii_letter(byte: np.ndarray) -> np.ndarray:
    return (byte | 0x20) - ord("a") < 26


def _is_accented_letter(lead: np.ndarray, trail: np.ndarray) -> np.ndarray:
    """Match UTF-8 byte pairs for U+00C0 to U+00FF, except the multiplication and division signs."""
    return (lead == 0xC3) & (trail != 0x97) & (trail != 0xB7)


def _find_split_points(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries, word ends and lines that start with a letter."""
    padded = np.pad(content, (3, 2))
    # ``byte_at[n]`` holds the byte at offset n from each position. uint8 subtraction wraps around.
    byte_at = {n: padded[3 + n : 3 + n + len(content)] for n in range(-3, 3)}
    # UTF-8 lead bytes 0xC3 to 0xDF and 0xE4 to 0xEF never start a whitespace character.
    after_word = (
        (byte_at[-1] - 0x21 < 0x5E)
        | (byte_at[-2] - 0xC3 < 0x1D)
        | (byte_at[-3] - 0xE4 < 0x0C)
    )
    after_letter = _is_ascii_letter(byte_at[-1]) | _is_accented_letter(
        byte_at[-2], byte_at[-1]
    )
    is_line_end = after_word & (content == ord("\n"))
    is_punctuation = np.isin(np.arange(256), list(_TRAILING_PUNCTUATION)).take(content)

    is_split_point = np.zeros(len(content) + 1, dtype=bool)
    is_split_point[:-1] = (
        is_line_end
        | (after_word & (content == ord(" ")))
        | (after_letter & is_punctuation)
    )
    is_split_point[1:] |= is_line_end & (
        _is_ascii_letter(byte_at[1]) | _is_accented_letter(byte_at[1], byte_at[2])
    )
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)


def _supports_splitting(config: dict) -> bool:
    """Return whether this tokenizer config gives the same ids for a text as for its split pieces."""

    def flatten_steps(step: dict | None, children_key: str) -> list[dict]:
        if step and step["type"] == "Sequence":
            return [
                leaf
                for child in step[children_key]
                for leaf in flatten_steps(child, children_key)
            ]
        return [step] if step else []

    def matches_any(step: dict, *allowed_steps: dict) -> bool:
        return any(allowed.items() <= step.items() for allowed in allowed_steps)

    def is_split_safe(token: dict) -> bool:
        content, offsets = get_bytes_and_offsets(pa.array([token["content"]]))
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        is_marker = re.fullmatch(r"\S*[<>\[\]|]\S*", token["content"]) is not None
        return (
            is_marker
            and len(_find_split_points(content, offsets)) == 2
            and not any(map(token.get, flags))
        )

    first_pre_tokenizer, *other_pre_tokenizers = flatten_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    normalizers = flatten_steps(config["normalizer"], "normalizers")
    return (
        all(matches_any(step, *_LOCAL_NORMALIZERS) for step in normalizers)
        and matches_any(first_pre_tokenizer, *_WORD_PRE_TOKENIZERS)
        and all(matches_any(step, _BYTE_LEVEL_CONFIG) for step in other_pre_tokenizers)
        and all(map(is_split_safe, config["added_tokens"]))
    )


class Encoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    The tokenizer file at ``path`` is read on construction, so executors do not need a copy.
    """

    def __init__(self, path: str, end_id: int):
        self.end_id = end_id
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._spelling = self._learn_spelling()
        letters = re.escape("".join(map(chr, self._spelling)).replace(" ", ""))
        self._plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + "".join(
            f" a {token.content} b{token.content}c" for token in added_tokens
        )
        expected = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._cache = PieceCache(self.dtype, slot_bits=12)
        self._may_cut = _supports_splitting(json.loads(self._tokenizer.to_str()))
        self._may_cut &= self.encode(pa.array([probe]))[0][:-1].tolist() == expected
        # Discard the probe's cache so that each worker builds its own.
        self._cache = None

    def _learn_spelling(self) -> dict[int, str]:
        """Build a translation table from a leading space and each plain letter to its model input.

        Characters that the pre-tokenizer splits from a following letter are omitted.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char_map = {}
        for character in " " + _PLAIN_LETTERS if pre_tokenizer else "":
            text = (
                normalizer.normalize_str(f"{character}a")
                if normalizer
                else f"{character}a"
            )
            words = [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if len(words) == 1:
                char_map[ord(character)] = words[0].removesuffix("a")
        return char_map if ord(" ") in char_map else {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        content, offsets = get_bytes_and_offsets(texts)
        split_points = (
            _find_split_points(content, offsets)
            if self._may_cut
            else np.unique(offsets)
        )
        self._cache = self._cache or PieceCache(self.dtype)
        ids, counts = self._cache.ids_of(
            content.tobytes(), split_points, self._encode_new
        )
        text_offsets = lengths_to_offsets(counts)[
            np.searchsorted(split_points, offsets)
        ]
        return np.insert(ids, text_offsets[1:], self.end_id), np.diff(text_offsets) + 1

    def _encode_new(self, pieces: list[str]) -> list[list[int]]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        plain_mask = [
            self._may_cut and self._plain_word.fullmatch(piece) for piece in pieces
        ]
        non_plain_pieces = [
            piece for piece, is_plain in zip(pieces, plain_mask) if not is_plain
        ]
        encodings = iter(
            self._tokenizer.encode_batch_fast(
                non_plain_pieces, add_special_tokens=False
            )
        )
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                [token.id for token in tokenize(piece.translate(self._spelling))]
                if is_plain
                else next(encodings).ids
            )
            for piece, is_plain in zip(pieces, plain_mask)
        ]
