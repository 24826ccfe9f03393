"""Removing lines that other documents already hold.

Distinct line hashes are sharded, each shard gets a minimal perfect hash over
its lines, and the hash indexes compact arrays with a fingerprint, a document
count and the first document of each line. Documents probe those arrays with
hashes; the text of a line is never shuffled or compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.perfect_hash import LineShard
from stratus.llm.tables import settle

#: Shorter lines (in code points, without outer white space) are never removed.
MIN_LINE_CHARS = 10
#: Distinct lines in one shard, and probes that one task answers.
SHARD_LINES = 1 << 18
TASK_PROBES = 1 << 20
WHITE = b" \t\n\x0b\x0c\r"

HASH_SCHEMA = "doc_id bigint, high bigint, low bigint"


def line_hashes(lines: list[bytes], min_chars: int = MIN_LINE_CHARS) -> list[bytes | None]:
    """16-byte hash of each line's key: outer white space gone, A-Z lower-cased. None for short lines."""
    out: list[bytes | None] = []
    for line in lines:
        key = line.strip(WHITE).lower()
        long_enough = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars)
        out.append(xxhash.xxh3_128_digest(key) if long_enough else None)
    return out


def document_lines(documents: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """(doc_id, hash of a line as two numbers), once per document row and line."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = {h for h in line_hashes((text.as_py() or "").encode().split(b"\n"), min_chars) if h}
                ids.append(np.full(len(own), doc_id, dtype=np.int64))
                hashes.extend(own)
            pair = np.frombuffer(b"".join(hashes), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(ids) if ids else pair[:, 0]), pa.array(pair[:, 0].copy()), pa.array(pair[:, 1].copy())],
                ["doc_id", "high", "low"])

    return documents.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text").mapInArrow(hashed, HASH_SCHEMA)


def build_index(lines: DataFrame, distinct_lines: int) -> DataFrame:
    """One row per shard: shard, probes (how many documents ask it), and the index as bytes."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        high, low = (rows[c].to_numpy().view(np.uint64) for c in ("high", "low"))
        shard = LineShard.build(high, low, rows["n_docs"].to_numpy(), rows["first_doc"].to_numpy())
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "probes": [int(rows["n_docs"].sum())], "index": [shard.to_bytes()]})

    sharded = lines.withColumn("shard", shard_of(distinct_lines))
    return sharded.groupBy("shard").applyInPandas(build, "shard bigint, probes bigint, index binary")


def shard_of(distinct_lines: int):
    return F.pmod(F.col("high"), F.lit(max(1, -(-distinct_lines // SHARD_LINES))).cast("bigint"))


def repeated_lines(lines: DataFrame, index: DataFrame, distinct_lines: int) -> DataFrame:
    """(doc_id, high, low) of lines whose first holder is another document.

    A shard that many documents ask (a very common line) is read by several
    tasks, each with its own part of the documents.
    """

    def probe(shards: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if shards.empty or asked.empty:
            return pd.DataFrame({"doc_id": [], "high": [], "low": []}, dtype="int64")
        shard = LineShard.from_bytes(shards["index"].iloc[0])
        counts, owners = shard.probe(*(asked[c].to_numpy().view(np.uint64) for c in ("high", "low")))
        return asked.loc[(counts > 1) & (owners < asked["doc_id"].to_numpy()), ["doc_id", "high", "low"]]

    tasks = F.ceil(F.col("probes") / F.lit(TASK_PROBES)).cast("int")
    # One small row per SHARD_LINES lines: 24 bytes for a quarter of a million lines.
    sizes = F.broadcast(index.select("shard", tasks.alias("tasks")))
    asked = lines.withColumn("shard", shard_of(distinct_lines)).join(sizes, "shard")
    asked = asked.withColumn("task", F.pmod(F.xxhash64("doc_id"), F.col("tasks")).cast("int")).drop("tasks")
    copies = index.select("shard", F.explode(F.sequence(F.lit(0), tasks - 1)).alias("task"), "index")
    return copies.groupBy("shard", "task").cogroup(asked.groupBy("shard", "task")).applyInPandas(probe, HASH_SCHEMA)


def dedup_lines(documents: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Keep each repeated line only in the document with the smallest doc_id that holds it.

    Returns all columns of ``documents`` with ``text`` rewritten, plus
    ``n_lines`` (before) and ``n_dropped``; columns of those two names are
    replaced. Lines count as equal without outer white space and with A-Z
    lower-cased. All rows of one doc_id are one document, which keeps its own
    repeats. A null text becomes empty (one line). A row without doc_id is left
    as it is and its lines count nowhere.
    """
    documents = documents.drop("n_lines", "n_dropped")
    lines = settle(document_lines(documents, min_chars), "document-lines")
    distinct = settle(lines.groupBy("high", "low").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc")),
                      "distinct-lines")
    n_distinct = distinct.count()
    index = settle(build_index(distinct, n_distinct), "line-index")
    gone = repeated_lines(lines, index, n_distinct).groupBy("doc_id").agg(
        F.collect_set(F.struct("high", "low")).alias("hashes"))
    gone = gone.select(F.col("doc_id").alias("__doc"), F.col("hashes.high").alias("__high"), F.col("hashes.low").alias("__low"))
    joined = documents.join(gone, documents["doc_id"] == gone["__doc"], "left").drop("__doc")
    text_at, names = [c.lower() for c in documents.columns].index("text"), documents.columns

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            high, low = batch.column(len(names)), batch.column(len(names) + 1)
            for i, text in enumerate(batch.column(text_at)):
                lines = (text.as_py() or "").encode().split(b"\n")
                kept = lines
                if high[i].is_valid:
                    pairs = np.stack([high[i].values.to_numpy(), low[i].values.to_numpy()], axis=1)
                    drop = {row.tobytes() for row in pairs}
                    kept = [x for x, h in zip(lines, line_hashes(lines, min_chars), strict=True) if h not in drop]
                texts.append(b"\n".join(kept).decode())
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            columns = [*batch.columns[: len(names)], pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_lines", "n_dropped"])

    schema = documents.withColumns({"n_lines": F.lit(0).cast("bigint"), "n_dropped": F.lit(0).cast("bigint")}).schema
    return joined.mapInArrow(rewrite, schema)
