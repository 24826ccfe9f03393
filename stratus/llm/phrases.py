"""Collocations of a corpus, counted in suffix trees that are built part by part.

All runs of up to three words that start at a word are the paths of one suffix
tree, cut off at depth three. It is split vertically: words are prefixes, a
prefix with more suffixes than a task should hold is extended by its next word,
and neighbouring prefixes are grouped until a group fills the memory budget.
Each group's subtree is then built on its own, and the count of a phrase is the
total of the leaves below its node.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.tables import settle

#: Longest phrase, which is the depth of the trees.
DEPTH = 3
#: Suffixes that one subtree may hold. A group's start is kept by every task, so larger corpora want larger groups.
GROUP_SUFFIXES = 1_000_000
#: Rows, and bytes of text, whose suffixes a task counts together at most before it sends them on.
CHUNK_ROWS = 2500
CHUNK_BYTES = 8 << 20
#: Parts among which the phrases of a language are ranked first.
RANK_PARTS = 64

#: Characters that end a piece of text; no phrase reaches across them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_MARKS = bytes.maketrans(PIECE_ENDS + b"\t", b"." * len(PIECE_ENDS) + b" ")


def word_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """The words of a batch of (lang, text) rows, part by part and language by language.

    Yields the language, the distinct words, and the text as places in that
    list; place 0 is the end of a piece. A-Z are lower-cased.
    """
    for first in range(0, len(batch), CHUNK_ROWS):
        part = batch.slice(first, CHUNK_ROWS)
        texts = defaultdict(list)
        for lang, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
            if text:
                texts["und" if lang is None else lang].append(text.encode())
        for lang, parts in texts.items():
            data = b"\n".join(parts).lower().translate(_MARKS)
            start = 0
            while start < len(data):
                cut = data.find(b".", start + CHUNK_BYTES)
                end = len(data) if cut < 0 else cut
                places: defaultdict[bytes, int] = defaultdict()
                places.default_factory = places.__len__
                places[b"."]
                words = data[start:end].replace(b".", b" . ").split(b" ")
                ids = np.fromiter(map(places.__getitem__, filter(None, words)), dtype=np.int64)
                yield lang, [b"", *list(places)[1:]], np.concatenate([ids, np.zeros(DEPTH, np.int64)])
                start = end


def suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first three words from every word on, with 0 after the end of its piece."""
    at = np.flatnonzero(ids)
    second = ids[at + 1]
    return ids[at], second, np.where(second > 0, ids[at + 2], 0)


def counted(columns: list[np.ndarray], n_words: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of ``columns`` and how often each occurs."""
    node, steps = np.zeros(len(columns[0]), np.int64), []
    for column in columns:
        keys, node = np.unique(node * n_words + column, return_inverse=True)
        steps.append(keys)
    totals, at, rows = np.bincount(node, minlength=len(steps[-1])), np.arange(len(steps[-1])), []
    for keys in reversed(steps):
        rows.append(keys[at] % n_words)
        at = keys[at] // n_words
    return rows[::-1], totals


def prefix_counts(texts: DataFrame, depth: int, crowded: set[tuple[bytes, ...]] | None = None) -> DataFrame:
    """How many suffixes start with each prefix of ``depth`` words (lang, prefix, n).

    Only prefixes that extend one of ``crowded`` (language, then words) are counted, if given.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, ids in word_chunks(batch):
                columns = list(suffixes(ids)[:depth])
                if crowded is not None:
                    place = {w: i for i, w in enumerate(words)}
                    paths = [[place[w] for w in p[1:]] for p in crowded if p[0] == lang.encode() and all(w in place for w in p[1:])]
                    weights = len(words) ** np.arange(depth - 1)
                    keep = np.isin(np.stack(columns[:-1], axis=1) @ weights, np.array(paths, np.int64).reshape(-1, depth - 1) @ weights)
                    columns = [c[keep] for c in columns]
                rows, n = counted(columns, len(words))
                names = pa.array(words, pa.binary()).cast(pa.string())
                flat = names.take(pa.array(np.stack(rows, axis=1).ravel())) if len(n) else names[:0]
                prefix = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * depth, pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), prefix, pa.array(n, pa.int64())], ["lang", "prefix", "n"])

    counts = texts.mapInArrow(run, "lang string, prefix array<string>, n bigint")
    return counts.groupBy("lang", "prefix").agg(F.sum("n").alias("n"))


def group_starts(prefixes: DataFrame, group_suffixes: int) -> list[tuple[bytes, ...]]:
    """The first prefix of each group: neighbours in sorted order share a group until it is full."""
    order = ["lang", "prefix"]
    dealt = settle(prefixes.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "word-prefixes")
    parts = dealt.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))
    before = F.sum("n").over(Window.partitionBy("part").orderBy(*order)) - F.col("n") + F.col("offset")
    grouped = dealt.join(F.broadcast(parts), "part").select(*order, F.floor(before / group_suffixes).alias("group"))
    starts = grouped.groupBy("group").agg(F.min(F.struct(*order)).alias("s")).select("s.*").collect()
    return sorted((r.lang.encode(), *(w.encode() for w in r.prefix)) for r in starts)


def pack_leaves(words: list[bytes], rows: np.ndarray, n: np.ndarray) -> bytes:
    """Leaves of one group, as places in their own list of words, and how often each occurs."""
    used, places = np.unique(rows, return_inverse=True)
    numbers = np.concatenate([places.ravel(), n]).astype("<u4")
    # Equal bytes of all numbers stand together, which packs far better.
    numbers = numbers.view(np.uint8).reshape(-1, 4).T.tobytes()
    return zlib.compress(len(n).to_bytes(4, "little") + numbers + b" ".join([words[i] for i in used]), 1)


def unpack_leaves(packed: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    data = zlib.decompress(packed)
    size = int.from_bytes(data[:4], "little") * (DEPTH + 1)
    numbers = np.frombuffer(data, np.uint8, 4 * size, 4).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)
    numbers = numbers.reshape(DEPTH + 1, -1)
    return data[4 + 4 * size :].split(b" "), numbers[:DEPTH], numbers[DEPTH]


def dealt_leaves(texts: DataFrame, starts: list[tuple[bytes, ...]]) -> DataFrame:
    """All suffixes, counted chunk by chunk: a row for each group that the chunk has suffixes of (group, lang, leaves)."""

    def groups(lang: bytes, words: list[bytes], rows: np.ndarray) -> np.ndarray:
        first = np.unique(rows[0])
        low = {int(w): bisect.bisect_right(starts, (lang, words[w])) - 1 for w in first}
        # No word holds the byte 0xff, so this comes after all suffixes of the word.
        split = [w for w, g in low.items() if bisect.bisect_right(starts, (lang, words[w], b"\xff")) - 1 > g]
        table = np.zeros(len(words), np.int64)
        table[list(low)] = list(low.values())
        group = table[rows[0]]
        for i in np.flatnonzero(np.isin(rows[0], split)).tolist():
            group[i] = bisect.bisect_right(starts, (lang, *(words[w] for w in rows[:, i]))) - 1
        return np.maximum(group, 0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, ids in word_chunks(batch):
                rows, n = counted(list(suffixes(ids)), len(words))
                rows = np.stack(rows)
                group = groups(lang.encode(), words, rows)
                order = np.argsort(group, kind="stable")
                found, at = np.unique(group[order], return_index=True)
                packed = [pack_leaves(words, rows[:, i], n[i]) for i in np.split(order, at[1:]) if len(i)]
                columns = [pa.array(found, pa.int64()), pa.array([lang] * len(found), pa.string()), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["group", "lang", "leaves"])

    return texts.mapInArrow(run, "group bigint, lang string, leaves binary")


def subtree_nodes(dealt: pa.Table, min_count: int) -> pa.Table:
    """Build the subtree of one group and return its nodes with at least ``min_count`` suffixes below them."""
    parts, found = defaultdict(list), []
    for lang, leaves in zip(dealt["lang"].to_pylist(), dealt["leaves"].to_pylist(), strict=True):
        parts[lang].append(leaves)
    for lang, packed in parts.items():
        places: defaultdict[bytes, int] = defaultdict()
        places.default_factory = places.__len__
        places[b""]
        columns, counts = [], []
        for words, rows, n in map(unpack_leaves, packed):
            columns.append(np.fromiter(map(places.__getitem__, words), np.int64, len(words))[rows])
            counts.append(n)
        leaves, n, words = np.concatenate(columns, axis=1), np.concatenate(counts), list(places)
        node = np.zeros(len(n), np.int64)
        for depth in range(1, DEPTH + 1):
            word = leaves[depth - 1]
            _, at, node = np.unique(node * len(words) + word, return_index=True, return_inverse=True)
            totals = np.zeros(len(at), np.int64)
            np.add.at(totals, node, n)
            kept = np.flatnonzero((totals >= min_count) & (word[at] > 0))
            phrases = [b" ".join([words[w] for w in path]).decode() for path in leaves[:depth, at[kept]].T.tolist()]
            found += zip([lang] * len(kept), [depth] * len(kept), phrases, totals[kept].tolist())
    types = [pa.string(), pa.int32(), pa.string(), pa.int64()]
    columns = zip(*found) if found else [[]] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["lang", "n_words", "phrase", "n"])


def phrase_counts(texts: DataFrame, min_count: int, group_suffixes: int) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases of up to three words found ``min_count`` times (lang, n_words, phrase, n), and words per language."""
    levels, crowded, known = [], None, []
    for depth in range(1, DEPTH + 1):
        counts = settle(prefix_counts(texts, depth, crowded), "prefix-counts")
        if depth == 1:
            totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
        too_many = F.col("n") > group_suffixes if depth < DEPTH else F.lit(False)
        # At most one in ``group_suffixes`` words can start a crowded prefix, so there are few.
        over = counts.where(too_many & (F.element_at("prefix", -1) != ""))
        levels.append(counts.where(~(too_many & (F.element_at("prefix", -1) != ""))))
        known.append(over.select("lang", F.lit(depth).alias("n_words"), F.array_join("prefix", " ").alias("phrase"), "n"))
        crowded = {(r.lang.encode(), *(w.encode() for w in r.prefix)) for r in over.collect()}
        if not crowded:
            break
    prefixes = levels[0]
    for level in levels[1:]:
        prefixes = prefixes.unionByName(level)
    leaves = dealt_leaves(texts, group_starts(prefixes, group_suffixes))
    nodes = leaves.groupBy("group").applyInArrow(lambda t: subtree_nodes(t, min_count), "lang string, n_words int, phrase string, n bigint")
    nodes = settle(nodes, "phrase-counts")
    # The subtree of a crowded prefix is spread over groups; its total is known from the counts above.
    whole = known[0]
    for more in known[1:]:
        whole = whole.unionByName(more)
    return nodes.join(whole, ["lang", "phrase"], "left_anti").unionByName(whole), totals


def mine_phrases(documents: DataFrame, min_count: int = 10, top: int = 2000, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The strongest collocations of two and three words of each language.

    A phrase found ``a`` times is cut in two where that tells least for it: its
    score is the smallest floor(1000000 * a * a / (l * r)) over all cuts, with
    ``l`` and ``r`` the counts of both parts. A phrase inside a longer one that
    is at least half as frequent is dropped. Returns the first ``top`` of each
    language by score, count and phrase.

    A null language is ``und``; null and empty texts hold no words. Repeated
    rows count each time. Other columns are ignored. An empty table gives none.
    """
    texts = documents.select("lang", "text")
    nodes, totals = phrase_counts(texts, min_count, group_suffixes)
    nodes = settle(nodes, "phrase-nodes")
    phrases = nodes.where(F.col("n_words") > 1).withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, n_words - 1)")))
    cuts = cuts.select("lang", "phrase", "n_words", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
                       F.expr("substring_index(phrase, ' ', k - n_words)").alias("right"))
    cuts = cuts.join(nodes.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(nodes.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    wide = {c: F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r")}
    cuts = cuts.withColumn("squared", F.lit(1_000_000).cast("decimal(7,0)") * (wide["a"] * wide["a"])).withColumn("parts", wide["l"] * wide["r"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("squared div parts").alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where(F.col("n_words") == DEPTH).select(
        "lang", F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    first = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
