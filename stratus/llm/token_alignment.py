"""Aligning the tokens that two tokenizers make of the same texts.

The tokens of each tokenizer form a 0/1 matrix over the bytes of the text: row
i marks the bytes of token i. The product of one matrix with the other's
transpose, computed row by row, has an entry for every pair of tokens that
share bytes. Positions where tokens of both sides end cut the text into groups;
the product of the two token-by-group matrices links all tokens of a group.
Counting in how many documents an id pair is linked shows which ids of the two
vocabularies stand for each other.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.packing import SPLIT_PATTERN
from stratus.llm.tables import settle

#: Entries of the left matrix that one step of a product expands; bounds its memory for very long texts.
BLOCK_ENTRIES = 1 << 20

ALIGNED_SCHEMA = (
    "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_group_links bigint, "
    "groups_sha256 string, pairs array<bigint>, times array<int>"
)


@dataclass(frozen=True)
class Incidence:
    """A 0/1 matrix in compressed rows: row i has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, columns and values of the non-zero cells of ``self @ other``, in row order.

        Each entry (i, k) adds row k of ``other`` to row i of the product.
        """
        other_widths, parts = np.diff(other.starts), []
        n_rows, first = len(self.starts) - 1, 0
        while first < n_rows:
            last = max(first + 1, int(np.searchsorted(self.starts, self.starts[first] + BLOCK_ENTRIES, "right")) - 1)
            inner = self.columns[self.starts[first] : self.starts[last]]
            widths = other_widths[inner]
            ends = np.cumsum(widths)
            places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(other.starts[inner] - (ends - widths), widths)
            rows = np.repeat(np.repeat(np.arange(first, last), np.diff(self.starts[first : last + 1])), widths)
            parts.append(np.unique(rows * other.width + other.columns[places], return_counts=True))
            first = last
        cells = np.concatenate([c for c, _ in parts]) if parts else np.zeros(0, np.int64)
        values = np.concatenate([v for _, v in parts]) if parts else np.zeros(0, np.int64)
        return cells // max(other.width, 1), cells % max(other.width, 1), values

    def additions_with(self, other: Incidence) -> int:
        """How many additions ``self @ other`` takes: its number of cells where no cell is added to twice."""
        return int(np.diff(other.starts)[self.columns].sum())


def runs(bounds: np.ndarray) -> Incidence:
    """The matrix whose row i covers the columns from ``bounds[i]`` to before ``bounds[i + 1]``."""
    return Incidence(bounds, np.arange(bounds[-1]), int(bounds[-1]))


def run_of(bounds: np.ndarray) -> Incidence:
    """The transpose of :func:`runs`: each column becomes a row that names its one run."""
    n = len(bounds) - 1
    return Incidence(np.arange(bounds[-1] + 1), np.repeat(np.arange(n), np.diff(bounds)), n)


@dataclass(frozen=True)
class Alignment:
    """Two token sequences of one text, cut into groups where tokens of both end.

    ``bytes_*`` and ``groups_*`` hold the bounds of tokens in bytes and of groups in tokens.
    """

    ids_a: np.ndarray
    ids_b: np.ndarray
    bytes_a: np.ndarray
    bytes_b: np.ndarray
    groups_a: np.ndarray
    groups_b: np.ndarray

    @classmethod
    def of(cls, ids_a: np.ndarray, ids_b: np.ndarray, lengths_a: np.ndarray, lengths_b: np.ndarray) -> Alignment:
        bytes_a = np.concatenate([[0], np.cumsum(lengths_a)])
        bytes_b = np.concatenate([[0], np.cumsum(lengths_b)])
        shared = np.intersect1d(bytes_a, bytes_b, assume_unique=True)
        return cls(ids_a, ids_b, bytes_a, bytes_b, np.searchsorted(bytes_a, shared), np.searchsorted(bytes_b, shared))

    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in both sequences of all tokens that share bytes, and how many they share."""
        return runs(self.bytes_a).times(run_of(self.bytes_b))

    def group_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Places in both sequences of all tokens of the same group."""
        a, b, _ = run_of(self.groups_a).times(runs(self.groups_b))
        return a, b

    def n_group_links(self) -> int:
        """The number of :meth:`group_links`, without making them: a group of long runs has very many."""
        return run_of(self.groups_a).additions_with(runs(self.groups_b))


@dataclass(frozen=True)
class Vocabulary:
    """One tokenizer: how to encode a text, and the bytes of every id."""

    encode: Callable[[str], list[int]]
    token_bytes: list[bytes]
    lengths: np.ndarray

    def ids(self, text: str, expected: bytes) -> np.ndarray | None:
        """The ids of ``text``, or None if their bytes are not the expected ones."""
        ids = self.encode(text)
        same = b"".join(map(self.token_bytes.__getitem__, ids)) == expected
        return np.array(ids, dtype=np.int64) if same else None


@functools.lru_cache(maxsize=1)
def _vocabularies(ranks: bytes, model: bytes) -> tuple[Vocabulary, Vocabulary]:
    import sentencepiece
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    by_rank = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    tokens = sorted(table, key=table.__getitem__)
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def piece_bytes(i: int) -> bytes:
        if pieces.is_control(i) or pieces.is_unknown(i):
            return b""
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:-1], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    spelled = [piece_bytes(i) for i in range(pieces.get_piece_size())]
    return (
        Vocabulary(lambda text: by_rank.encode_ordinary(" " + text), tokens, np.array([len(t) for t in tokens])),
        Vocabulary(lambda text: pieces.encode(text, num_threads=1), spelled, np.array([len(t) for t in spelled])),
    )


@functools.lru_cache(maxsize=1)
def _id_texts(size_a: int, size_b: int) -> list[str]:
    """Every id with the mark that follows it: A ids inside and at the end of a group, then B ids likewise."""
    return [f"{i}{mark}" for size, marks in ((size_a, ",|"), (size_b, ",;")) for mark in marks for i in range(size)]


def group_text(found: Alignment, size_a: int, size_b: int) -> str:
    """The groups as text: ``a1,a2|b1;a3|b2,b3`` with the decimal ids of both sides."""
    group_a, group_b = run_of(found.groups_a).columns, run_of(found.groups_b).columns
    codes = np.empty(len(found.ids_a) + len(found.ids_b), dtype=np.int64)
    last_a, last_b = np.zeros(len(found.ids_a), np.int64), np.zeros(len(found.ids_b), np.int64)
    last_a[found.groups_a[1:] - 1] = 1
    last_b[found.groups_b[1:] - 1] = 1
    codes[np.arange(len(found.ids_a)) + found.groups_b[group_a]] = found.ids_a + size_a * last_a
    codes[np.arange(len(found.ids_b)) + found.groups_a[group_b + 1]] = 2 * size_a + found.ids_b + size_b * last_b
    return "".join(map(_id_texts(size_a, size_b).__getitem__, codes.tolist()))[:-1]


def _aligned(documents: DataFrame, tokenizer_dir: str) -> tuple[DataFrame, int]:
    """One row per document with its counts and its distinct linked id pairs, and the size of the second vocabulary."""
    files = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(tokenizer_dir, name), "rb") as f:
            files.append(f.read())
    size_b = len(_vocabularies(*files)[1].lengths)

    def align(doc_id: int | None, row: int, text: str | None) -> tuple:
        a, b = _vocabularies(*files)
        expected = b" " + (text or "").encode()
        ids_a = a.ids(text, expected) if text else None
        ids_b = b.ids(text, expected) if ids_a is not None else None
        if ids_b is None:
            return row, doc_id, 0, 0, 0, 0, 0, "", [], []
        found = Alignment.of(ids_a, ids_b, a.lengths[ids_a], b.lengths[ids_b])
        left, right, _ = found.overlaps()
        pairs, times = np.unique(ids_a[left] * size_b + ids_b[right], return_counts=True)
        digest = hashlib.sha256(group_text(found, len(a.lengths), size_b).encode()).hexdigest()
        counts = len(ids_a), len(ids_b), len(found.groups_a) - 1, len(left), found.n_group_links()
        return row, doc_id, *counts, digest, pairs, times.astype(np.int32)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in ALIGNED_SCHEMA.split(", ")]
        types = [pa.string() if c.endswith(" string") else pa.list_(pa.int64()) if c.endswith("<bigint>")
                 else pa.list_(pa.int32()) if c.endswith("<int>") else pa.int64() for c in ALIGNED_SCHEMA.split(", ")]
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                rows = [align(*r) for r in zip(*(c.to_pylist() for c in part.columns), strict=True)]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    return rows.mapInArrow(run, ALIGNED_SCHEMA), size_b


def align_tokenizers(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of both tokenizers in every document, and weigh each link by the whole corpus.

    ``tokenizer_dir`` (default: the folder in ``TOKENIZER_DIR``) holds
    ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model``. A link is a pair of
    tokens that share bytes; its count is the number of documents in which its
    two ids are linked. ``n_best`` counts the links whose count is the highest
    of their first id, ``count_sum`` adds up the counts of all links.

    Each row is a document of its own, repeated and null ids included. A null
    or empty text, and one whose bytes a tokenizer does not give back, has no
    tokens: its numbers are 0 and its digest is empty. Other columns are dropped.
    """
    rows, size_b = _aligned(documents, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    aligned = settle(rows, "aligned-tokens")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts = settle(counts.withColumn("id_a", F.expr(f"pair div {size_b}")), "linked-ids")
    highest = counts.groupBy("id_a").agg(F.max("n").alias("highest"))
    # Written first, so Spark knows its size and broadcasts it only while it is small.
    weights = settle(counts.join(highest, "id_a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "link-weights")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").cast("long").alias("times"))
    sums = links.join(weights, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    )
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
        "groups_sha256", "n_group_links",
    )
