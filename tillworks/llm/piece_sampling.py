"""Reproducible SentencePiece sampling (subword regularization) and lossless decoding.

Training on a different segmentation of the same text in each epoch makes a model more robust. Random
numbers are derived from the seed, the document id and the position in the text, so task retries and
repartitioning produce the same piece ids. No shuffle is required.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, size, xxhash64

from tillworks.llm.batches import map_texts, sanitize_text
from tillworks.llm.piece_lattice import SentencePieceModel

ALPHA = 0.2


def encode_pieces(
    docs: DataFrame, model_path: str, alpha: float = ALPHA, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, sampled ``piece_ids``, ``n_pieces`` and ``round_trip`` for each row.

    ``round_trip`` is true if decoding reproduces the text byte for byte. Use the epoch as ``seed``.

    Null and empty texts produce no pieces, and long texts are not truncated. Rows with the same id and
    text get the same pieces, even if the id is null; duplicate texts with different ids are sampled
    independently. Empty input returns no rows.
    """
    model = SentencePieceModel(model_path, alpha)

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        ids = model.sample(texts, seeds.to_numpy())
        round_trip = pc.equal(model.decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays(
            [ids, round_trip], ["piece_ids", "round_trip"]
        )

    schema = "piece_ids array<int>, round_trip boolean"
    encoded = map_texts(
        encode_batch, schema, sanitize_text(), xxhash64(lit(seed), "doc_id")
    )
    n_pieces = size("encoded.piece_ids").cast("bigint").alias("n_pieces")
    encoded_df = docs.select("doc_id", encoded.alias("encoded"))
    return encoded_df.select(
        "doc_id", "encoded.piece_ids", n_pieces, "encoded.round_trip"
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``piece_ids`` for each row.

    Null lists, null ids and control ids decode to empty text. Invalid UTF-8 is replaced with U+FFFD,
    and out-of-vocabulary ids raise an error; :func:`encode_pieces` produces neither.
    """
    decoded = map_texts(
        SentencePieceModel(model_path, ALPHA).decode,
        "binary",
        col("piece_ids").cast("array<int>"),
    )
    return encoded_df.select(
        "doc_id", make_valid_utf8(decoded.cast("string")).alias("text")
    )
