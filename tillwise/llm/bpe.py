"""Byte-level BPE encoding and decoding with a sentencepiece model made from a tokenizer's ranks.

Byte-level vocabularies come as a table of byte strings and merge ranks. Sentencepiece merges the neighbouring
pieces whose union has the highest score, so the same merges result if every byte is written as a printable
character of its own and each piece scores its negated rank. The model is serialised directly, without any
training, and with an identity normaliser so that no character is touched. Texts are split into pre-tokens
first, as merges never cross their borders. Decoding maps ids back to bytes.

Defined results for odd input: NULL text is an empty text, without ids; repeated rows are encoded alike; an
empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.text import read

#: The public split pattern that belongs to the vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids a worker remembers.
REMEMBERED = 200_000

_BPE, _NORMAL, _UNKNOWN = 2, 1, 2  # values of the model format's enumerations


def byte_characters() -> list[str]:
    """For each byte, the printable character that stands for it in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _number(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a whole number, a 32-bit float, or bytes."""
    if isinstance(value, float):
        return _number(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _number(number << 3) + _number(value)
    return _number(number << 3 | 2) + _number(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the positions in ``tokens``, ordered by rank.

    An unknown piece has to exist; it comes last, and no text yields it, as every byte is a piece.
    """
    names = byte_characters()
    pieces = [
        _field(1, "".join(names[b] for b in token).encode()) + _field(2, float(-rank)) + _field(3, _NORMAL)
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN))
    trainer = _field(3, _BPE) + _field(4, len(pieces)) + _field(40, len(tokens))
    # No prefix, no collapsed or escaped spaces.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (one base64 token and its rank a line), by rank."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


class ByteBpe:
    """Encodes and decodes texts; remembers the ids of the pre-tokens it has met."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self._names = dict(enumerate(byte_characters()))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        pre_tokens = self._split(text)
        if len(self._known) > REMEMBERED:
            self._known.clear()
        if new := [*set(pre_tokens).difference(self._known)]:
            mapped = [t.encode().decode("latin-1").translate(self._names) for t in new]
            self._known.update(zip(new, self._processor.encode(mapped, num_threads=1), strict=True))
        return list(chain.from_iterable(map(self._known.__getitem__, pre_tokens)))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _codec(tokens: tuple[bytes, ...]) -> ByteBpe:
    return ByteBpe(list(tokens))


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text)."""
    tokens = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(rank_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokens.value)
        for rows in batches:
            ids = pa.array([codec.encode(t.as_py() or "") for t in rows.column("text")], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, data) for every row of ``encoded`` (doc_id, ids): the bytes that the ids stand for."""
    tokens = encoded.sparkSession.sparkContext.broadcast(tuple(read_ranks(rank_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokens.value)
        for rows in batches:
            data = pa.array([codec.decode(ids.as_py() or []) for ids in rows.column("ids")], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), data], ["doc_id", "data"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, data binary")


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encodes every text and decodes its ids, and returns digests of both in place of the data.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas), decoded_sha256 and exact,
    whether the decoded bytes are the text's. Equal digests on two clusters, or before and after an upgrade,
    show that nothing in a tokenised corpus has changed.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(rank_file)))
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, exact boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokens.value)
        decimal = [str(i) for i in range(len(codec.tokens))]
        for rows in batches:
            counts, id_digests, data_digests, exact = [], [], [], []
            for value in rows.column("text"):
                text = value.as_py() or ""
                ids = codec.encode(text)
                data = codec.decode(ids)
                counts.append(len(ids))
                id_digests.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                data_digests.append(hashlib.sha256(data).hexdigest())
                exact.append(data == text.encode())
            columns = [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string())]
            columns += [pa.array(data_digests, pa.string()), pa.array(exact, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def run_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip(read(spark, folder, "documents"), rank_file)
