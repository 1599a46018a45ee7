"""Byte-level BPE encoding and decoding through a sentencepiece model built from a rank file.

The model is serialised straight from the vocabulary: every token's bytes
become characters of a private alphabet (byte ``b`` is the character
``0x100 + b``, so no piece holds white space), its score is the negative rank,
and the normaliser leaves text as it is. Sentencepiece then merges the pair
with the lowest rank first, as byte-level BPE does. Decoding is the inverse
mapping from ids to bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.common import id_type, map_texts

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pre-tokens: English contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 200_000
_CHARACTERS = {byte: chr(0x100 + byte) for byte in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by rank, from lines of base64 text and rank; ranks must be dense."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[rank] for rank in range(len(ranks))]


def _as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_CHARACTERS)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: a message or string, a number, or a 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the ranks; the unknown piece comes last."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _field(1, _as_characters(token).encode()) + _field(2, float(-rank)) + _field(3, normal))
              for rank, token in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(40, len(tokens))
    # Identity: no added prefix, no removed or escaped spaces.
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normaliser)


class _Pieces(dict):
    """Ids of each pre-token as little-endian 32-bit bytes, kept for the frequent ones."""

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self.encode(_as_characters(piece.encode()))
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed


def encode_texts(docs: DataFrame, rank_file: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text, as little-endian unsigned 32-bit integers.

    Each match of ``pattern`` is encoded on its own; strings that look like
    special tokens are ordinary text. Null and empty texts have no ids;
    repeated rows give repeated rows. ``rank_file`` defaults to the 50k
    vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    model = docs.sparkSession.sparkContext.broadcast(sentencepiece_model(read_ranks(_path(rank_file))))

    def each():
        import regex

        split, pieces = regex.compile(pattern).findall, _Pieces(model.value)
        return lambda text: (b"".join(map(pieces.__getitem__, split(text.decode()))),)

    return map_texts(docs, "ids binary", each)


def decode_ids(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``(doc_id, ids, text)``: the bytes that the ids stand for, as binary ``text``."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(_path(rank_file)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = tokens.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(of, memoryview(ids.as_py()).cast("I"))) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {id_type(encoded)}, ids binary, text binary")


def _path(rank_file: str | None) -> str:
    return rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Per document the number of tokens and the digests of its ids and of the text decoded from them."""
    return decode_ids(encode_texts(docs, rank_file), rank_file).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
