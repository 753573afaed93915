"""Load a SentencePiece BPE model and apply its merges using a priority queue."""

import re
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

# The symbol that represents a space in pieces and in normalised text.
SPACE_SYMBOL = "▁"

# Protobuf constants for the model file, in order: model field numbers, piece field numbers, the
# trainer spec's model type field with its BPE enum value, and the piece type enum.
_PIECES, _TRAINER = 1, 2
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _MERGES = 3, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)


class BpeModel:
    """Vocabulary parsed from a serialised SentencePiece model. Non-BPE models are rejected."""

    def __init__(self, model_proto: bytes):
        fields = list(_fields(model_proto))
        trainer_spec = b"".join(
            value for field_number, value in fields if field_number == _TRAINER
        )
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        ids_by_type: dict[int, dict[str, int]] = {
            piece_type: {} for piece_type in range(_NORMAL, _BYTE + 1)
        }
        for piece_id, piece in enumerate(pieces):
            ids_by_type[piece.get(_KIND, _NORMAL)][piece[_TEXT].decode()] = piece_id
        if (
            dict(_fields(trainer_spec)).get(_MODEL_TYPE) != _MERGES
            or ids_by_type[_UNUSED]
        ):
            raise ValueError(
                "only an unrestricted vocabulary of the merge type can be applied"
            )

        self.ids = ids_by_type[_NORMAL] | ids_by_type[_USER_DEFINED]
        (self.unknown_id,) = ids_by_type[_UNKNOWN].values()
        self._byte_ids = [
            piece_id for _, piece_id in sorted(ids_by_type[_BYTE].items())
        ]
        self._priorities = {
            text: -struct.unpack("<f", pieces[piece_id].get(_SCORE, bytes(4)))[0]
            for text, piece_id in self.ids.items()
        }
        longest_first = sorted(ids_by_type[_USER_DEFINED], key=len, reverse=True)
        self._user_defined = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, normalised_text: str) -> list[int]:
        """Encode normalised text to token ids.

        A user-defined symbol is a single piece and is never merged. Out-of-vocabulary characters
        use byte fallback if the model has byte pieces; otherwise, each run of such characters maps
        to one unknown id.
        """
        ids: list[int] = []
        for index, segment in enumerate(self._user_defined.split(normalised_text)):
            for symbol in [segment] if index % 2 else self.merge(segment):
                if symbol in self.ids:
                    ids.append(self.ids[symbol])
                elif self._byte_ids:
                    ids += [self._byte_ids[byte] for byte in symbol.encode()]
                elif ids[-1:] != [self.unknown_id]:
                    ids.append(self.unknown_id)
        return ids

    def merge(self, text: str) -> list[str]:
        """Split text into characters and merge adjacent symbols until no pair is in the vocabulary.

        A heap orders candidate pairs by descending score, then left to right. Each merge pushes up
        to two new adjacent pairs. Entries invalidated by a merge are skipped when popped.
        """
        size = len(text)
        get_priority = self._priorities.get
        # For each position, ``ends`` holds the end of the symbol that starts there (0 if none), and
        # ``starts`` holds the start of the symbol that ends there.
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        heap = [
            (priority, start, start + 2)
            for start in range(size - 1)
            if (priority := get_priority(text[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != stop:
                continue
            ends[start], ends[middle], starts[stop] = stop, 0, start
            prev_start, next_end = starts[start], ends[stop]
            if start and (priority := get_priority(text[prev_start:stop])) is not None:
                heappush(heap, (priority, prev_start, stop))
            if (
                stop < size
                and (priority := get_priority(text[start:next_end])) is not None
            ):
                heappush(heap, (priority, start, next_end))
        return [text[start:end] for start, end in zip(range(size), ends) if end]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
