"""Packing tokenised documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared lengths, which is what block-diagonal attention costs). A piece goes
to the open sequence where it fits under every capacity and leaves the least
weighted residual, or best matches it by weighted dot product.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import settle

#: Split pattern of the byte-level vocabulary, as its publisher documents it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Pieces packed together by one task. A group leaves at most a few sequences
#: part-filled, so thousands of sequences a group keep the loss far below 0.1 %.
GROUP_PIECES = 16_384

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each dimension weighs when a place is chosen.

    By default only the tokens bind: neither the number of documents nor the
    attention cost of a full sequence can be exceeded by 2048 tokens.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "residual"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], dtype=np.float64)


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None, tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id``, and cut those longer than ``tokens``.

    All pieces of a cut document are full but the first. Each row is a document
    of its own, repeated ids included; a null text is empty and gives one piece
    of length 1. ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encoding.encode(text.as_py() or "", allowed_special="all"), end_id], dtype="<u4")
                start, stop, piece = 0, (len(ids) - 1) % tokens + 1, 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
                    start, stop, piece = stop, stop + tokens, piece + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names) \
                if rows else pa.RecordBatch.from_pylist([], pa.schema(list(zip(names, types, strict=True))))

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces placed first."""
    limits, weights = capacity.limits(), np.array(capacity.weights)
    demand = np.stack([lengths, np.ones_like(lengths), lengths * lengths], axis=1).astype(np.float64)
    if (demand > limits).any():
        raise ValueError("a piece is larger than an empty sequence")
    scale = weights / limits**2
    left = np.empty((len(lengths) + 1, 3))
    names = np.empty(len(lengths) + 1, dtype=np.int64)  # sequence of each open row
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    n_open = n_bins = 0
    smallest = demand.min(axis=0) if len(lengths) else limits
    for i in np.argsort(-lengths, kind="stable"):
        need, rest = demand[i], left[:n_open]
        after = rest - need
        fits = after.min(axis=1) >= 0 if n_open else np.zeros(0, dtype=bool)
        at = -1
        if fits.any():
            score = (after * after) @ scale if capacity.rule == "residual" else -(rest @ (need * scale))
            score[~fits] = np.inf
            at = int(score.argmin())
        else:
            at, names[n_open], left[n_open] = n_open, n_bins, limits
            n_open, n_bins = n_open + 1, n_bins + 1
        bins[i], offsets[i] = names[at], capacity.tokens - left[at, 0]
        left[at] -= need
        if (left[at] < smallest).any():  # nothing fits any more: close it
            n_open -= 1
            left[at], names[at] = left[n_open], names[n_open]
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: Capacity | None = None) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` is a written table. Its rows are dealt evenly into groups of
    about :data:`GROUP_PIECES`, by row and not by key, so repeated documents
    cannot fill one group.
    """
    limits = capacity or Capacity()
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(rows["length"].to_numpy(), limits)
        return rows.drop(columns="bin_group").assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    dealt = pieces.withColumn("bin_group", F.monotonically_increasing_id() % F.lit(groups))
    return dealt.groupBy("bin_group").applyInPandas(pack, PACKED_SCHEMA)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, capacity: Capacity | None = None) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text; other columns are ignored) and pack them into sequences.

    Returns one row per piece: doc_id, piece, start (tokens of the document
    before it), length, ids_crc32, sequence_id and offset.
    """
    limits = capacity or Capacity()
    return pack_pieces(settle(token_pieces(documents, tokenizer_dir, limits.tokens), "token-pieces"), limits)
