"""Encode documents as SentencePiece ids and decode ids back to text."""

from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamwise.llm.arrays import make_struct_array
from seamwise.llm.piece_model import PieceModel
from seamwise.llm.piece_transducer import PieceTransducer
from seamwise.llm.word_cache import SLICE_BYTES
from seamwise.llm.workers import apply_in_slices, sanitize_text


@lru_cache(maxsize=4)
def compile_piece_model(path: str) -> PieceTransducer:
    """Compile a BPE or unigram model file into a transducer. Models with user-defined pieces are rejected."""
    return PieceTransducer(PieceModel.read(path))


def encode_pieces(documents: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Tokenize the full `text`, adding `ids` (identical to the SentencePiece library's output) and `round_trips`.

    `round_trips` is true if decoding the ids reproduces the text. With byte fallback, preserved spaces and no
    character map, only a literal U+2581 fails to round-trip, because it decodes to a space. No BOS or EOS piece is
    added, and no shuffle is required.

    Null and empty texts produce no ids and count as round-tripping. Each row is encoded independently, including
    duplicates, and an empty input produces an empty output. Other columns are preserved, but existing `ids` and
    `round_trips` columns are overwritten.
    """
    encode = partial(_encode, transducer=transducer)
    return_type = "STRUCT<ids: ARRAY<INT>, round_trips: BOOLEAN>"
    encoded = apply_in_slices(
        documents.sparkSession, encode, sanitize_text("text"), return_type, SLICE_BYTES
    )
    fields = {name: F.col("ids")[name] for name in ("ids", "round_trips")}
    return documents.withColumn("ids", encoded).withColumns(fields)


def decode_pieces(encoded_df: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Add a `text` column decoded from `ids`.

    A null or empty list decodes to an empty string. Control pieces produce no output. Null and out-of-vocabulary
    ids are treated as the unknown piece, and each byte piece that isn't part of valid UTF-8 decodes to U+FFFD.
    Other columns are preserved, but an existing `text` column is overwritten.
    """
    ids = F.coalesce(F.col("ids"), F.array()).cast("array<bigint>")
    return encoded_df.withColumn(
        "text",
        apply_in_slices(encoded_df.sparkSession, transducer.decode, ids, "STRING"),
    )


def _encode(texts: pa.Array, transducer: PieceTransducer) -> pa.Array:
    ids = transducer.encode(texts)
    return make_struct_array(
        ids=ids, round_trips=pc.equal(transducer.decode(ids), texts)
    )
