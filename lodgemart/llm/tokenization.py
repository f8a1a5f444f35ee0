"""Encode and decode text with a SentencePiece model.

Token ids match SentencePiece's own output for unigram and BPE models without user-defined symbols.
The SentencePiece library loads the model and normalises text; ``viterbi`` handles segmentation.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lodgemart.llm.batches import chunk_slices, offsets, with_text_columns
from lodgemart.llm.pieces import SPACE, PieceVocabulary
from lodgemart.llm.viterbi import segment_texts

DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger chunks have a higher share of duplicate words, which are only segmented once.
_CHUNK_BYTES = 2 << 20
_CHUNK_IDS = 1 << 20
# Each invalid UTF-8 byte decodes to one replacement character.
_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


class Tokenizer:
    """A tokenizer whose model is serialized with the tasks, so executors never read the model file.

    ``path`` defaults to ``DEFAULT_MODEL`` in the directory set by ``TOKENIZER_DIR``.
    """

    def __init__(self, path: str | Path | None = None):
        self._proto = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        model = SentencePieceProcessor(model_proto=self._proto)
        self._pieces = PieceVocabulary(model)
        self._speller = _PieceDecoder(model)

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Encode each ``text`` in full and add the result as ``token_ids``.

        If ``verify`` is set, the ids are decoded in the same pass, and ``round_trip`` indicates
        whether the decoded text matches the input.

        Null text returns null and empty text returns no ids. Ties between segmentations go to the
        one with the longer last piece. Rows are encoded independently, so duplicates get the same
        result, other columns may be null and empty input returns no rows. Existing columns with the
        output names are replaced.
        """
        model = SentencePieceProcessor(model_proto=self._proto)

        def encode_batch(texts: list[bytes]) -> list[pa.Array]:
            ids = segment_texts(
                [model.normalize(text).decode() for text in texts], self._pieces
            )
            if not verify:
                return [ids]
            return [
                ids,
                pc.equal(self._speller.spell(ids).cast(pa.binary()), pa.array(texts)),
            ]

        schema = "token_ids array<int>" + (", round_trip boolean" if verify else "")
        encoded = with_text_columns(docs, encode_batch, schema, _CHUNK_BYTES)
        return encoded.withColumn(
            "token_ids", F.when(~F.isnull("text"), F.col("token_ids"))
        )

    def decode(self, df: DataFrame, into: str = "text") -> DataFrame:
        """Decode ``token_ids`` to the column named by ``into``, replacing it if it exists.

        The output is the normalised text: the U+2581 marker decodes to a space. A null array returns
        null. Control ids, null elements and out-of-vocabulary ids are skipped.
        """
        decoder = self._speller

        @F.arrow_udf("string")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            chunks = chunk_slices(
                id_lists.value_lengths().fill_null(0).to_numpy(), _CHUNK_IDS
            )
            return pa.concat_arrays(
                [decoder.spell(id_lists[chunk]) for chunk in chunks]
            )

        return df.withColumn(into, decode_batch.asNondeterministic()("token_ids"))


class _PieceDecoder:
    """Decodes token ids using an id-to-bytes lookup table."""

    def __init__(self, model: SentencePieceProcessor):
        pieces = [_piece_to_bytes(model, token_id) for token_id in range(len(model))]
        self._spellings = pa.array(pieces)
        self._is_blank = np.array([not piece for piece in pieces])
        # The first piece of a text may start with a dummy prefix space added by the encoder.
        decoded = [model.decode([token_id]).encode() for token_id in range(len(model))]
        self._added_spaces = [
            int(piece == b" " + text) for piece, text in zip(pieces, decoded)
        ]

    def spell(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        bounds = offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        is_invalid = (ids < 0) | (ids >= len(self._spellings))
        skipped = np.flatnonzero(is_invalid | self._is_blank.take(ids, mode="clip"))
        ids, bounds = np.delete(ids, skipped), bounds - np.searchsorted(skipped, bounds)

        joined = pc.binary_join(
            pa.ListArray.from_arrays(bounds, self._spellings.take(ids)), b""
        )
        texts = [
            _decode_utf8(data[self._added_spaces[ids[start]] :]) if data else ""
            for data, start in zip(joined.to_pylist(), bounds)
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null())


def _piece_to_bytes(model: SentencePieceProcessor, token_id: int) -> bytes:
    if model.is_byte(token_id):
        return bytes([int(model.id_to_piece(token_id).strip("<>"), 16)])
    if model.is_control(token_id) or model.is_unknown(token_id):
        return model.decode([token_id]).encode()
    return model.id_to_piece(token_id).replace(SPACE, " ").encode()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_INVALID_BYTES)
