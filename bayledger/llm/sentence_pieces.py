"""Corpus-scale SentencePiece encoding and decoding for BPE vocabularies.

Two characters can only be merged if they are adjacent in some vocabulary piece. Normalised texts
are split at every other position into *fragments*, mostly words, which can be encoded
independently. Each worker runs the BPE encoder from ``piece_model`` once per distinct fragment and
caches the ids. The uncached fragments of every Arrow batch are also encoded with the sentencepiece
library, and any mismatch fails the job, so every emitted id is verified. No shuffle is required.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from bayledger.functions.binding import with_column_once
from bayledger.llm.arrays import lengths_to_offsets, to_list_array
from bayledger.llm.piece_cache import PieceCache
from bayledger.llm.piece_model import SPACE_SYMBOL, BpeModel
from bayledger.llm.tasks import BroadcastModel, apply_to_texts

# Appending this to a serialised model overrides its normaliser: no character map, no dummy prefix
# and no whitespace removal. The library then encodes each fragment verbatim.
_IDENTITY_NORMALISER_SPEC = bytes.fromhex("1a06 1200 1800 2000")


class SentencePieceCodec:
    """Encodes and decodes Arrow arrays, matching the library's output for the model at ``path``.

    The model file is read on construction, so executors do not need a copy. ``check_whole_texts``
    also verifies each full text against the library, which is several times slower.
    """

    def __init__(
        self,
        path: str,
        add_bos: bool = False,
        add_eos: bool = True,
        check_whole_texts: bool = False,
    ):
        model_proto = Path(path).read_bytes()
        self._model = BpeModel(model_proto)
        self._library = SentencePieceProcessor(model_proto=model_proto)
        self._fragment_library = SentencePieceProcessor(
            model_proto=model_proto + _IDENTITY_NORMALISER_SPEC
        )
        self._begin = [self._library.bos_id()] * add_bos
        self._end = [self._library.eos_id()] * add_eos
        if -1 in self._begin + self._end:
            raise ValueError(
                "the model has no id for the begin or end that was asked for"
            )
        self._check_whole_texts = check_whole_texts
        self._cache: PieceCache | None = None

        self._may_join = np.zeros(1 << 16, dtype=bool)
        self._may_join[
            _byte_pairs(b"\xff".join(map(_compact_space_symbols, self._model.ids)))
        ] = True
        # Never split before a UTF-8 continuation byte (0x80 to 0xBF).
        self._may_join[0x8000:0xC000] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        strings = texts.to_pylist()
        normalised = [
            _compact_space_symbols(self._library.normalize(text)) for text in strings
        ]
        content = b"".join(normalised)
        offsets = lengths_to_offsets([*map(len, normalised)])
        is_split_point = np.zeros(len(content) + 1, dtype=bool)
        is_split_point[1:-1] = ~self._may_join.take(_byte_pairs(content))
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)

        self._cache = self._cache or PieceCache(np.dtype(np.int32))
        ids, counts = self._cache.ids_of(content, split_points, self._encode_fragments)
        ids, id_offsets = self._fuse_unknown(
            ids, lengths_to_offsets(counts)[np.searchsorted(split_points, offsets)]
        )
        if self._check_whole_texts:
            _verify_against_library(
                self._library,
                strings,
                to_list_array(ids, np.diff(id_offsets)).to_pylist(),
            )

        special_ids = self._begin + self._end
        positions = np.array(
            [id_offsets[:-1]] * len(self._begin) + [id_offsets[1:]] * len(self._end),
            int,
        )
        ids = np.insert(ids, positions.T.ravel(), np.tile(special_ids, len(texts)))
        return to_list_array(ids, np.diff(id_offsets) + len(special_ids))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null lists are treated as empty; null ids are skipped."""
        ids = [
            id_list.values.drop_null().to_numpy() for id_list in id_lists.fill_null([])
        ]
        return pa.array(
            self._library.decode(ids, num_threads=1) if ids else [], pa.string()
        )

    def _encode_fragments(self, fragments: list[str]) -> list[list[int]]:
        fragments = [fragment.replace(" ", SPACE_SYMBOL) for fragment in fragments]
        encoded = [*map(self._model.encode, fragments)]
        _verify_against_library(self._fragment_library, fragments, encoded)
        return encoded

    def _fuse_unknown(
        self, ids: np.ndarray, id_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse each run of unknown ids within a text to one id, even across fragments."""
        unknown_indices = np.flatnonzero(ids == self._model.unknown_id)
        drop_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], id_offsets
        )
        return np.delete(ids, drop_indices), id_offsets - np.searchsorted(
            drop_indices, id_offsets
        )


class BroadcastSentencePieceCodec:
    """Broadcasts a codec once and exposes it as column expressions."""

    def __init__(self, spark: SparkSession, codec: SentencePieceCodec):
        self._shared = BroadcastModel(spark, codec)

    def encode(self, text: Column | str) -> Column:
        """Encode ``text`` without truncation. Null text yields only the configured BOS/EOS ids."""
        broadcast_codec = self._shared
        return apply_to_texts(
            lambda texts: broadcast_codec.value.encode(texts), text, "ARRAY<INT>"
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text. An out-of-vocabulary id fails the job."""
        broadcast_codec = self._shared

        @arrow_udf("STRING")
        def to_text(id_lists: pa.Array) -> pa.Array:
            return broadcast_codec.value.decode(id_lists)

        return to_text(ids.cast("array<int>"))


def encode_documents(docs: DataFrame, codec: BroadcastSentencePieceCodec) -> DataFrame:
    """Return one ``doc_id, ids`` row per row of ``docs``. Empty input gives an empty result.

    Null or empty text yields only the configured BOS/EOS ids, and long text is not truncated. Among
    pairs with equal scores, the leftmost is merged first. Document ids are passed through
    unchanged, so they may be null or duplicated.
    """
    return with_column_once(docs, "ids", codec.encode("text")).select("doc_id", "ids")


def _compact_space_symbols(text: str) -> bytes:
    """Encode as UTF-8, replacing the three-byte space symbol with an ASCII space.

    This is reversible because normalised text contains no ASCII spaces.
    """
    return text.encode().replace(SPACE_SYMBOL.encode(), b" ")


def _byte_pairs(content: bytes) -> np.ndarray:
    """Return every pair of adjacent bytes as a little-endian uint16."""
    return np.ndarray(max(len(content) - 1, 0), "<u2", content, strides=1)


def _verify_against_library(
    processor: SentencePieceProcessor, texts: list[str], encoded: list[list[int]]
) -> None:
    for text, actual, expected in zip(
        texts, encoded, processor.encode(texts, num_threads=1)
    ):
        if actual != expected:
            raise ValueError(
                f"the sentencepiece library encodes {text[:80]!r} differently"
            )
