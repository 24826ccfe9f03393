"""Removing long byte strings that stand in more than one place.

Every string of 400 bytes is named by the smallest hash among its 64-byte parts,
so equal strings have equal names wherever they stand. Neighbouring strings of
one name form a run. Equal runs need no further look: all their strings repeat.
The bytes of the other runs go, by name, to tasks that compare them with suffix
arrays. A short passage that very many texts share gives one name to more runs
than a task should hold; the strings of such a name are hashed one by one and
counted, which spreads them over all tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.perfect_hash import mix
from stratus.llm.rolling_hash import running_sums, string_hashes
from stratus.llm.suffix_levels import SuffixLevels
from stratus.llm.tables import settle

SIZE = 400
PART = 64
#: Runs compared by one task, which is also the most that one name may bring there, and strings that enter the suffix arrays at a time.
TASK_RUNS = 2048
BATCH_STRINGS = 1 << 17
#: Strings of a run whose naming part stands in it once.
RUN_STRINGS = SIZE - PART + 1
RUNS = "text_id bigint, name bigint, run_id bigint, start bigint, n bigint, again boolean"


def text_id(raw: bytes) -> int:
    return xxhash.xxh3_64_intdigest(raw) - (1 << 63)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    padded = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    left = np.minimum.accumulate(padded, axis=1).ravel()
    right = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(right[:n], left[width - 1 : width - 1 + n])


def string_runs(raw: bytes) -> tuple[np.ndarray, ...]:
    """(name, run id, start, number of strings, whether a string may repeat within the run) of each run."""
    if len(raw) < SIZE:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, bool))
    sums, back = running_sums(raw)
    parts = mix((sums[PART:] - sums[:-PART]) * back[: len(raw) - PART + 1])
    width = RUN_STRINGS
    names = _least(parts, width)
    starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    counts = np.diff(starts, append=len(names))
    own = names[starts]
    ids = mix((sums[starts + counts + SIZE - 1] - sums[starts]) * back[starts] + counts.astype(np.uint64))
    # Two equal strings in one run hold its naming part at two places.
    known = np.unique(own)
    at = np.minimum(np.searchsorted(known, parts), len(known) - 1)
    places = np.flatnonzero(known[at] == parts)
    keys = np.sort(at[places] * (len(raw) + 1) + places)
    base = np.searchsorted(known, own) * (len(raw) + 1) + starts
    again = np.searchsorted(keys, base + counts + width - 1) - np.searchsorted(keys, base) > 1
    return own, ids, starts, counts, again


def document_runs(documents: DataFrame) -> DataFrame:
    """The runs of every row's text."""

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["text_id", "name", "run_id", "start", "n", "again"]
        for batch in batches:
            parts = [(text_id(raw), *string_runs(raw)) for t in batch.column(0) if len(raw := (t.as_py() or "").encode()) >= SIZE]
            if parts:
                ids = np.repeat([p[0] for p in parts], [len(p[1]) for p in parts])
                columns = [ids, *(np.concatenate(c) for c in list(zip(*parts, strict=True))[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names)

    return documents.select("text").mapInArrow(runs, RUNS)


def _repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Strings of each run that repeat, as ranges of places in the run."""
    levels, batch, size = SuffixLevels(SIZE), [], 0
    rows = rows.drop_duplicates(["name", "run_id"])
    for packed in rows["packed"]:
        batch.append(zlib.decompress(packed))
        size += len(batch[-1]) - SIZE + 1
        if size >= BATCH_STRINGS:
            levels.add(batch)
            batch, size = [], 0
    levels.add(batch)
    found, at, out = levels.result(), 0, []
    for name, run_id, n in zip(rows["name"], rows["run_id"], rows["n"], strict=True):
        edges = np.flatnonzero(np.diff(found[at : at + n].astype(np.int8), prepend=0, append=0))
        out += [(name, run_id, a, b) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        at += n
    return pd.DataFrame(out, columns=["name", "run_id", "low", "high"], dtype=np.int64)


def _counted_repeats(pieces: DataFrame) -> DataFrame:
    """The same ranges as :func:`_repeats`, for names with more runs than one task should hold."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, run_id, packed in zip(batch["name"], batch["run_id"], batch["packed"], strict=True):
                hashes = string_hashes(zlib.decompress(packed.as_py()), SIZE).view(np.int64)
                n = len(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, name.as_py())), pa.array(np.full(n, run_id.as_py())), pa.array(np.arange(n)), pa.array(hashes)],
                    ["name", "run_id", "place", "hash"])

    def ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, run_id, places in zip(*batch.columns, strict=True):
                at = np.sort(places.values.to_numpy())
                cuts = np.flatnonzero(np.diff(at) > 1) + 1
                low, high = at[np.concatenate([[0], cuts])], at[np.concatenate([cuts - 1, [len(at) - 1]])] + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(low), name.as_py())), pa.array(np.full(len(low), run_id.as_py())), pa.array(low), pa.array(high)],
                    ["name", "run_id", "low", "high"])

    strings = settle(pieces.select("name", "run_id", "packed").mapInArrow(
        hashed, "name bigint, run_id bigint, place bigint, hash bigint"), "crowded-strings")
    repeated = strings.groupBy("hash").agg(F.count("*").alias("copies")).where("copies > 1").select("hash")
    found = strings.join(repeated, "hash", "left_semi").groupBy("name", "run_id").agg(F.collect_list("place").alias("places"))
    return found.mapInArrow(ranges, "name bigint, run_id bigint, low bigint, high bigint")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(text_id, spans): byte ranges of each text that a repeated string covers; they may overlap."""
    runs = settle(document_runs(documents), "string-runs")
    kinds = settle(runs.groupBy("name", "run_id").agg(
        F.count("*").alias("copies"), F.max("again").alias("again"), F.max("n").alias("n"), F.min(F.struct("text_id", "start")).alias("at")), "run-kinds")
    open_ = F.col("copies") == 1
    groups = kinds.groupBy("name").agg(F.count("*").alias("kinds"), F.max(open_).alias("open"), F.max("again").alias("again_any"),
                                      (F.sum("n") > TASK_RUNS * RUN_STRINGS).alias("crowded"))
    needed = kinds.join(groups.where("open and (kinds > 1 or again_any)").select("name", "crowded"), "name")
    wanted = needed.groupBy("at.text_id").agg(F.collect_list(F.struct("name", "run_id", F.col("at.start").alias("start"), "n", "crowded")).alias("runs"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, own in zip(batch.column(0), batch.column(1), strict=True):
                raw = zlib.decompress(text.as_py())
                out += [{"name": r["name"], "run_id": r["run_id"], "n": r["n"], "crowded": r["crowded"],
                         "packed": zlib.compress(raw[r["start"] : r["start"] + r["n"] + SIZE - 1], 1)} for r in own.as_py()]
            yield pa.RecordBatch.from_pylist(out, pa.schema(
                [("name", pa.int64()), ("run_id", pa.int64()), ("n", pa.int64()), ("crowded", pa.bool_()), ("packed", pa.binary())]))

    texts = _identified(documents).groupBy("text_id").agg(F.first("packed").alias("packed"))
    pieces = settle(texts.join(wanted, "text_id").select("packed", "runs").mapInArrow(
        cut, "name bigint, run_id bigint, n bigint, crowded boolean, packed binary"), "open-runs")
    compared = pieces.where("not crowded")
    tasks = max(1, compared.count() // TASK_RUNS)
    partly = compared.groupBy(F.pmod(F.xxhash64("name"), F.lit(tasks)).alias("task")).applyInPandas(
        _repeats, "name bigint, run_id bigint, low bigint, high bigint")
    partly = partly.unionByName(_counted_repeats(pieces.where("crowded")))
    partly = partly.join(kinds.where(open_).select("name", "run_id"), ["name", "run_id"])
    whole = kinds.where(~open_).select("name", "run_id", F.lit(0).cast("bigint").alias("low"), F.col("n").alias("high"))
    found = runs.join(settle(whole.unionByName(partly), "repeated-strings"), ["name", "run_id"])
    span = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + SIZE - 1).alias("high"))
    return found.groupBy("text_id").agg(F.collect_set(span).alias("spans"))


def _identified(documents: DataFrame) -> DataFrame:
    """(text_id, packed) of texts long enough to hold a string."""

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raws = [raw for t in batch.column(0) if len(raw := (t.as_py() or "").encode()) >= SIZE]
            yield pa.RecordBatch.from_arrays(
                [pa.array([text_id(r) for r in raws], pa.int64()), pa.array([zlib.compress(r, 1) for r in raws], pa.binary())], ["text_id", "packed"])

    return documents.select("text").mapInArrow(name, "text_id bigint, packed binary")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every row of ``documents``.

    ``kept`` is the text's UTF-8 bytes without those covered by a 400-byte
    string that starts at any other place, in the same text or another;
    repeated rows are other texts. Null texts are empty, texts under 400 bytes
    stay whole, and other columns are ignored. A cut may split a character, so
    ``kept`` is binary.
    """
    spans = settle(repeated_spans(documents), "repeated-spans")

    def named(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raws = [(t.as_py() or "").encode() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([text_id(r) for r in raws], pa.int64()),
                                              pa.array([zlib.compress(r, 1) for r in raws], pa.binary())], ["doc_id", "text_id", "packed"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, packed, own in zip(*batch.columns, strict=True):
                raw = zlib.decompress(packed.as_py())
                kept, at, removed, n_spans = [], 0, 0, 0
                for low, high in sorted((s["low"], s["high"]) for s in own.as_py() or ()):
                    if low > at or not n_spans:
                        kept.append(raw[at:low])
                        n_spans += 1
                    removed += max(0, high - max(low, at))
                    at = max(at, high)
                kept.append(raw[at:])
                out.append((doc_id.as_py(), b"".join(kept), len(raw), removed, n_spans))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names) if out \
                else pa.RecordBatch.from_pylist([], pa.schema(list(zip(names, types, strict=True))))

    names, types = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"], [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    rows = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(named, "doc_id bigint, text_id bigint, packed binary")
    return rows.join(spans, "text_id", "left").select("doc_id", "packed", "spans").mapInArrow(
        cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
