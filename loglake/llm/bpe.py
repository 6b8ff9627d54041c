"""Byte-level BPE with a sentencepiece model made directly from a table of ranks.

Every byte has one printable character; a vocabulary entry becomes a piece of
such characters whose score is its negative rank, so the model merges the pair
of lowest rank first.  The text is split by the vocabulary's pattern, each part
is encoded by itself, and ids are decoded by the inverse table.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from loglake.llm.common import SpacedEncoder, binary_lists, cut_ids, map_batches, other_columns

# Contractions, words, numbers, other signs (each with an optional space before) and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def parse_ranks(ranks_file: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of ``<base64> <rank>``."""
    pairs = (line.split() for line in ranks_file.splitlines())
    return {base64.b64decode(pair[0]): int(pair[1]) for pair in pairs if pair}


def byte_characters() -> dict[int, int]:
    """One character per byte value: printable Latin-1 stands for itself, the rest follows from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [value for value in range(256) if value not in printable]
    return {value: value for value in printable} | {value: 0x100 + at for at, value in enumerate(others)}


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model of the vocabulary; piece id = position in rank order + 1."""
    characters = byte_characters()
    model = sentencepiece_model_pb2.ModelProto()
    model.pieces.add(piece="<unk>", score=0.0, type=2)
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece=token.decode("latin-1").translate(characters), score=-float(rank), type=1)
    model.trainer_spec.model_type = 2
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = 0
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    rules = model.normalizer_spec
    rules.name = "identity"
    rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
    return model.SerializeToString()


@lru_cache(maxsize=1)
def text_encoder(ranks_file: bytes) -> SpacedEncoder:
    """An encoder of texts; kept, with what it has looked up, for later tasks of the same process."""
    ranks = parse_ranks(ranks_file)
    characters = byte_characters()
    pieces = SentencePieceProcessor(model_proto=build_model(ranks))
    by_piece = np.array([-1, *sorted(ranks.values())])
    whole = {token.decode("latin-1").translate(characters): [rank] for token, rank in ranks.items()}
    parts = regex.compile(SPLIT_PATTERN)

    def encode(stretches: list[str]) -> list[bytes]:
        # A space and letters are one part.
        split = [[text] if text[1:].isalpha() and text[0] == " " else parts.findall(text) for text in stretches]
        # No UTF-8 text has the byte 255, so it can part the parts.
        joined = b"\xff".join(part.encode() for listed in split for part in listed)
        spelled = joined.decode("latin-1").translate(characters).split("\xff")
        encoded = pieces.encode(spelled, out_type=int, num_threads=1) if joined else []
        # An entry of the vocabulary is one token, even if no merges lead to it.
        sizes = [1 if part in whole else len(found) for part, found in zip(spelled, encoded)]
        flat = by_piece[np.fromiter(chain.from_iterable(encoded), np.int64)]
        if sum(sizes) != len(flat):
            flat = np.fromiter(
                chain.from_iterable(whole.get(part) or by_piece[found] for part, found in zip(spelled, encoded)), np.int64
            )
        counts = iter(sizes)
        return cut_ids(flat, [sum(islice(counts, len(listed))) for listed in split])

    return SpacedEncoder(encode)


def encode(df: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Replace the text column by ``ids`` (array of int).

    Null and empty texts have no ids.  Other columns stay; one already named
    ``ids_col`` is replaced.
    """
    ranks_file = Path(ranks_path).read_bytes()
    kept = other_columns(df, text_col, ids_col)
    names = [field.name for field in kept]

    def convert():
        to_ids = text_encoder(ranks_file)

        def function(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = to_ids(batch.column(len(names)).to_pylist())
            columns = [batch.column(at) for at in range(len(names))]
            return pa.RecordBatch.from_arrays([*columns, binary_lists(ids, "<i4", pa.int32())], [*names, ids_col])

        return function

    schema = T.StructType([*kept, T.StructField(ids_col, T.ArrayType(T.IntegerType()))])
    return map_batches(df.select(*(f"`{name}`" for name in names), f"`{text_col}`"), convert, schema)


def decode(df: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for.

    A null list gives no bytes; an id outside the vocabulary is an error.
    """
    tokens = {rank: token for token, rank in parse_ranks(Path(ranks_path).read_bytes()).items()}
    kept = other_columns(df, bytes_col)
    names = [field.name for field in kept]
    at = [name.lower() for name in names].index(ids_col.lower())

    def convert():
        def function(batch: pa.RecordBatch) -> pa.RecordBatch:
            lists = batch.column(at)
            ids = np.asarray(lists.flatten()).tolist()
            ends = np.cumsum(np.nan_to_num(np.asarray(lists.value_lengths().fill_null(0)))).tolist()
            texts, start = [], 0
            for end in ends:
                texts.append(b"".join(map(tokens.__getitem__, ids[start:end])))
                start = end
            columns = [batch.column(position) for position in range(len(names))]
            return pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], [*names, bytes_col])

        return function

    schema = T.StructType([*kept, T.StructField(bytes_col, T.BinaryType())])
    return map_batches(df.select(*(f"`{name}`" for name in names)), convert, schema)
