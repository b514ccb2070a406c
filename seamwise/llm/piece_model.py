"""SentencePiece model loading, with transducers for normalisation and decoding."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2 as model_format

from seamwise.llm.arrays import pack_bytes, unpack_bytes, unpack_lists
from seamwise.llm.character_map import CharacterMap

SPACE_MARK = "▁"

_Piece = model_format.ModelProto.SentencePiece
_START, _IN_WORD, _AFTER_SPACE = range(3)
_SPACE = ord(" ")
# Python's `surrogateescape` error handler decodes each invalid UTF-8 byte to one of these surrogates.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


@dataclass(frozen=True)
class PieceModel:
    """A parsed model. `scores` and `ids` cover only normal pieces. `byte_ids` is empty without byte fallback."""

    is_bpe: bool
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    surfaces: list[bytes]
    adds_prefix: bool
    collapses_spaces: bool
    character_map: bytes

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        model = model_format.ModelProto.FromString(Path(path).read_bytes())
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        unsupported = {
            "types other than BPE and unigram": trainer.model_type
            not in (trainer.BPE, trainer.UNIGRAM),
            "rules for decoding": model.denormalizer_spec.precompiled_charsmap,
            "trailing or unmarked spaces": trainer.treat_whitespace_as_suffix
            or not normalizer.escape_whitespaces,
            "user-defined or unused pieces": any(
                p.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for p in model.pieces
            ),
        }
        if detected := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(
                f"{path}: models with {' or '.join(detected)} aren't supported"
            )
        ids = {
            piece.piece: i
            for i, piece in enumerate(model.pieces)
            if piece.type == _Piece.NORMAL
        }
        byte_to_id = {
            int(byte.piece[1:-1], 16): i
            for i, byte in enumerate(model.pieces)
            if byte.type == _Piece.BYTE
        }
        unknown_id = next(
            i for i, piece in enumerate(model.pieces) if piece.type == _Piece.UNKNOWN
        )
        surfaces = {
            i: piece.replace(SPACE_MARK, " ").encode() for piece, i in ids.items()
        }
        surfaces |= {i: bytes([byte]) for byte, i in byte_to_id.items()} | {
            unknown_id: trainer.unk_surface.encode()
        }
        return cls(
            is_bpe=trainer.model_type == trainer.BPE,
            ids=ids,
            scores={piece: model.pieces[i].score for piece, i in ids.items()},
            byte_ids=(
                [byte_to_id[byte] for byte in range(256)]
                if trainer.byte_fallback
                else []
            ),
            unknown_id=unknown_id,
            surfaces=[surfaces.get(i, b"") for i in range(len(model.pieces))],
            adds_prefix=normalizer.add_dummy_prefix,
            collapses_spaces=normalizer.remove_extra_whitespaces,
            character_map=normalizer.precompiled_charsmap,
        )


class Normalizer:
    """Applies the model's character map, if any, then normalises spaces with a three-state byte-level transducer.

    Each arc optionally emits a space, then optionally copies its input byte. The state depends only on the previous
    byte, so all states in a batch can be computed in one vectorised pass.
    """

    def __init__(self, model: PieceModel):
        self._map_characters = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self._collapses = model.collapses_spaces
        self._adds_prefix = model.adds_prefix
        # Tables are indexed by [state, is_space]. A collapsed space is emitted at the start of the next word.
        self._writes_space = np.zeros((3, 2), bool)
        self._writes_space[_START] = model.adds_prefix
        self._writes_space[_AFTER_SPACE, 0] = model.collapses_spaces
        self._drops = np.zeros((3, 2), bool)
        self._drops[:, 1] = model.collapses_spaces

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and offsets of the normalised texts, with a space representing `SPACE_MARK`."""
        if not self._map_characters:
            return self._mark_spaces(texts)
        normalized = pack_bytes(*self._mark_spaces(self._map_characters(texts)))
        if self._adds_prefix and not self._collapses:
            # Add the dummy prefix even if the character map removed the entire text.
            normalized = pc.if_else(
                pc.and_(pc.equal(normalized, ""), pc.not_equal(texts, "")),
                " ",
                normalized,
            )
        return unpack_bytes(normalized)

    def _mark_spaces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._collapses:
            texts = pc.utf8_rtrim(pc.utf8_ltrim(texts, " "), f" {SPACE_MARK}")
        data, offsets = unpack_bytes(texts)
        is_space = (data == _SPACE).view(np.uint8)
        states = np.insert(is_space + np.uint8(_IN_WORD), 0, _START)
        states[offsets] = _START
        arcs = (2 * states[:-1] + is_space).tobytes()
        insertions, deletions = (
            np.flatnonzero(
                np.frombuffer(arcs.translate(table.tobytes().ljust(256, b"\0")), bool)
            )
            for table in (self._writes_space, self._drops)
        )
        data = np.insert(
            np.delete(data, deletions),
            insertions - np.searchsorted(deletions, insertions),
            _SPACE,
        )
        return data, offsets + np.searchsorted(insertions, offsets) - np.searchsorted(
            deletions, offsets
        )


class Decoder:
    """Inverse transducer that decodes ids to text. The first arc that emits output omits a leading space."""

    def __init__(self, model: PieceModel):
        self._unknown_id = model.unknown_id
        self._n_ids = len(model.surfaces)
        text_ids = (
            set(model.ids.values())
            if model.adds_prefix or model.collapses_spaces
            else ()
        )
        stripped = [
            text.removeprefix(b" ") if i in text_ids else text
            for i, text in enumerate(model.surfaces)
        ]
        self._writes = np.array(
            [
                bool(text)
                for text in (stripped if model.collapses_spaces else model.surfaces)
            ]
        )
        self._surfaces = pa.array(model.surfaces + stripped, pa.large_binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = unpack_lists(id_lists)
        ids = np.where((ids >= 0) & (ids < self._n_ids), ids, self._unknown_id).astype(
            np.int32
        )
        positions, ends = offsets[:-1], offsets[1:]
        while (is_active := positions < ends).any():
            positions = positions[is_active]
            ends = ends[is_active]
            is_empty = ~self._writes[ids[positions]]
            ids[positions] += self._n_ids
            positions = positions[is_empty] + 1
            ends = ends[is_empty]
        data, piece_offsets = unpack_bytes(self._surfaces.take(ids))
        texts = pack_bytes(data, piece_offsets[offsets], pa.large_binary())
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            sanitized = [
                text.decode("utf-8", "surrogateescape").translate(
                    _INVALID_BYTE_REPLACEMENTS
                )
                for text in texts.to_pylist()
            ]
            return pa.array(sanitized, pa.large_string())
