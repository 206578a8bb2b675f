"""SentencePiece encoding and decoding as column functions, using vectorised BPE merge rounds.

The SentencePiece library is only used to load the model. Each slice of texts is split into words, and merges are
applied to all distinct words at once. Null texts and id lists are treated as empty, null ids are skipped, and rows are
processed independently.
"""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from collabgraph.llm.documents import sanitize_text
from collabgraph.llm.merge_rounds import MergeTable
from collabgraph.llm.ragged import Ragged, apply_in_slices

_SPACE_MARK, _SPACE = "▁", ord(" ")
# Sentinel bytes that never occur in UTF-8. 0xFF marks control pieces; 0xFE represents the raw bytes 0xFE and 0xFF.
_CONTROL_BYTE, _INVALID_BYTE = 0xFF, 0xFE
_ESCAPED_BYTE = re.compile("[\udc80-\udcfe]")
# Detects unsupported models: any normalisation or other model type would encode this text differently.
_PROBE_TEXT = "  Ａé ﬁ\tunbelievably  interconnectedness 12 \U0001fae0 "


class SentencePieceModel:
    """A BPE model with byte fallback and no normalisation, loaded from `path`. Other models raise `ValueError`."""

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        pieces, surfaces = {}, []
        self._byte_ids = np.full(256, processor.unk_id(), np.int32)
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                self._byte_ids[byte_value := int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([min(byte_value, _INVALID_BYTE)]))
            elif processor.is_control(piece_id):
                surfaces.append(bytes([_CONTROL_BYTE]))
            elif processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                pieces[piece] = piece_id
                surfaces.append(piece.encode())

        self._surfaces = Ragged.of_rows(surfaces, np.uint8)
        self._is_text = np.array([surface[0] != _CONTROL_BYTE for surface in surfaces])
        self._opens_word = np.isin(
            np.arange(len(surfaces)),
            [pieces[piece] for piece in pieces if piece[0] == " "],
        )
        char_ids = {
            ord(piece): piece_id
            for piece, piece_id in pieces.items()
            if len(piece) == 1
        }
        self._letters = pd.Index(char_ids.keys())
        self._letter_ids = np.array([*char_ids.values(), -1], np.int32)
        self._merges = _build_merge_table(pieces, processor)
        # User-defined symbols have no score. Add them to the probe to check that they are not split.
        probe = _PROBE_TEXT + "".join(
            piece
            for piece, piece_id in pieces.items()
            if not processor.get_score(piece_id)
        )
        has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in pieces)
        if has_multiword_pieces or self.encode_texts(
            pa.array([probe])
        ).values.tolist() != processor.encode(probe):
            raise ValueError(
                f"{path} is not a word-wise BPE model with byte fallback and identity normalisation."
            )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS tokens."""
        return apply_in_slices(
            lambda texts: self.encode_texts(texts).to_lists(),
            sanitize_text(text),
            "array<int>",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode a list of token ids to text. An out-of-vocabulary id fails the job."""
        non_null_ids = array_compact(coalesce(ids, array())).cast("array<int>")
        return apply_in_slices(
            lambda id_lists: self.decode_ids(Ragged.of_lists(id_lists)),
            non_null_ids,
            "string",
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single pass, returning a struct of the token `ids` and the `decoded` text."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids.to_lists(), self.decode_ids(ids)], ["ids", "decoded"]
            )

        return apply_in_slices(
            encode_and_decode, sanitize_text(text), "ids array<int>, decoded string"
        )

    def encode_texts(self, texts: pa.Array) -> Ragged:
        spaced = pc.replace_substring(texts, _SPACE_MARK, " ")
        text = Ragged.of_bytes(
            pc.if_else(
                pc.equal(spaced, ""), spaced, pc.binary_replace_slice(spaced, 0, 0, " ")
            )
        )
        # A word includes its leading spaces, because no piece contains a space after a non-space character.
        is_word_start = text.values == _SPACE
        is_word_start[1:] &= text.values[:-1] != _SPACE
        words, word_indices = text.distinct_parts(is_word_start)
        return self._merges.merge(self._symbols(words)).spell(word_indices)

    def decode_ids(self, ids: Ragged) -> pa.Array:
        if (
            not 0
            <= ids.values.min(initial=0)
            <= ids.values.max(initial=0)
            < len(self._surfaces)
        ):
            raise ValueError("An id is outside the model's vocabulary.")
        text_ids = ids.where(self._is_text[ids.values])
        has_prefix = np.zeros(len(ids), bool)
        has_prefix[text_ids.lengths > 0] = self._opens_word[
            text_ids.values[text_ids.offsets[:-1][text_ids.lengths > 0]]
        ]
        raw = self._surfaces.spell(ids)
        texts = (
            _decode_utf8(raw[row].tobytes())[prefix:]
            for row, prefix in enumerate(has_prefix.tolist())
        )
        return pa.array(texts, pa.string())

    def _symbols(self, words: Ragged) -> Ragged:
        """Map each character of the UTF-8 `words` to a piece id, using byte fallback for unknown characters."""
        code_points = np.frombuffer(
            words.values.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        is_lead = words.values & 0xC0 != 0x80
        char_ids = self._letter_ids[
            self._letters.get_indexer(code_points.astype(np.int64))
        ][np.cumsum(is_lead) - 1]
        is_oov = char_ids < 0
        return Ragged(
            np.where(is_oov, self._byte_ids[words.values], char_ids), words.offsets
        ).where(is_lead | is_oov)


def _build_merge_table(
    pieces: dict[str, int], processor: SentencePieceProcessor
) -> MergeTable:
    """Build a merge for each pair of pieces that concatenate to a third, ranked by that piece's descending score."""
    _, ranks = np.unique(
        [-processor.get_score(piece_id) for piece_id in pieces.values()],
        return_inverse=True,
    )
    return MergeTable(
        [
            (pieces[piece[:split]], pieces[piece[split:]], pieces[piece], rank)
            for piece, rank in zip(pieces, ranks)
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        ]
    )


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD and dropping control pieces."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", raw.decode(errors="surrogateescape")).replace(
            "\udcff", ""
        )
