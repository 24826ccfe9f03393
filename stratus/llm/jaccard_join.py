"""Linking documents whose word shingles overlap by three quarters or more.

Shingles are ordered globally, rare ones first. Two sets with a Jaccard
similarity of 3/4 must share one of the first quarter of their shingles, so
documents that share such a shingle meet in a block, which is named after its
smallest member. Within a block a prefix tree finds the links: first over these
first quarters alone, which rule most sets out, then over the whole sets of the
rest, so that few texts travel. Documents with equal sets are one class and take
part once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.llm.prefix_tree import SetTree
from stratus.llm.shingles import set_id, shingle_set
from stratus.llm.tables import settle

WORDS = 5
#: Buckets that shingles are counted in; the counts only set the order. With more
#: buckets, passages that many documents share stand out and name fewer blocks.
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
#: Sets compared by one task at a time; larger blocks are split.
BLOCK_SETS = 512
#: Sets that one task holds at a time, of many small blocks or a few large ones.
TASK_SETS = 2048
#: Buckets of doc_ids by which texts that nobody asks for are left out.
ASKED = 1 << 24

LINKS = "a bigint, b bigint"


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def shingle_counts(documents: DataFrame, words: int = WORDS) -> np.ndarray:
    """How many shingles of all documents fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(total, _bucket(shingle_set(text.as_py(), words)), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = documents.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows = counted.toArrow()
    out = np.zeros(BUCKETS, dtype=np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def document_sets(documents: DataFrame, counts: np.ndarray, words: int = WORDS) -> DataFrame:
    """(doc_id, n_shingles, set_id, prefix): each row's shingle set, with the shingles that a similar set must share."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, prefixes = [], [], []
            for text in batch.column(1):
                own = shingle_set(text.as_py(), words)
                n = len(own) - (3 * len(own) + 3) // 4 + 1 if len(own) else 0
                order = np.argsort(counts[_bucket(own)], kind="stable")[:n]
                sizes.append(len(own))
                names.append(set_id(own))
                prefixes.append(own[order].view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            values = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], ["doc_id", "n_shingles", "set_id", "prefix"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, set_id binary, prefix array<bigint>")


def candidate_blocks(prefixes: DataFrame) -> DataFrame:
    """(block, class_id): sets that share a prefix shingle, under the smallest class that has it."""
    postings = prefixes.select("class_id", F.explode("prefix").alias("shingle"))
    # A window moves the postings once; counting them first and joining the counts would move them twice.
    same = Window.partitionBy("shingle")
    named = postings.withColumns({"block": F.min("class_id").over(same), "last": F.max("class_id").over(same)})
    return named.where("block != last").select("block", "class_id").distinct()


def _tree_links(words: int):
    """Links within each part of each block; rows that ask are compared with all rows, others only stand in the tree."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        sets: dict[int, np.ndarray] = {}
        for name, expected, packed in zip(rows["class_id"], rows["set_id"], rows["packed"], strict=True):
            # A doc_id may stand for several texts; only the one that was asked for has this set.
            if name not in sets and set_id(own := shingle_set(zlib.decompress(packed).decode(), words)) == bytes(expected):
                sets[name] = own
        rows = rows.drop(columns=["packed", "set_id"]).drop_duplicates().sort_values(["asks", "class_id"], ascending=[False, True])
        found: list[tuple[int, int]] = []
        for _, part in rows.groupby(["block", "group", "part"], sort=False):
            names, asks = part["class_id"].to_numpy(), part["asks"].to_numpy()
            tree = SetTree([sets[n] for n in names])
            found += [(names[i], names[j]) for i, j in tree.links(np.flatnonzero(asks).tolist())]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return links


PARTS = "block bigint, group int, part int, class_id bigint, asks boolean, set_id binary, doc_id bigint"


def _possible_members(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of each part that may link with a row that asks, or are such a row, judged by their first shingles."""
    rows, kept = rows.reset_index(drop=True), []  # batches may repeat an index
    for _, part in rows.groupby(["block", "group", "part"], sort=False):
        tree = SetTree([np.unique(s) for s in part["sketch"]], part["n_shingles"].to_numpy())
        kept += [part.index[list(pair)] for pair in tree.links(np.flatnonzero(part["asks"].to_numpy()).tolist())]
    found = np.unique(np.concatenate(kept)) if kept else []
    return rows.loc[found, ["block", "group", "part", "class_id", "asks", "set_id", "doc_id"]]


def packed_texts(documents: DataFrame, asked: DataFrame) -> DataFrame:
    """(doc_id, packed): texts compressed for the way to their blocks, without most of those whose doc_id is not in ``asked``."""
    bucket = F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(ASKED)).cast("int").alias("bucket")
    used = np.zeros(ASKED, dtype=bool)
    used[asked.select(bucket).distinct().toArrow()["bucket"].to_numpy()] = True
    bits = np.packbits(used)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(bits).view(bool)
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch.column(2).to_numpy()]))
            packed = [zlib.compress((t.as_py() or "").encode(), 3) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "packed"])

    return documents.select(F.col("doc_id").cast("bigint"), "text", bucket).mapInArrow(pack, "doc_id bigint, packed binary")


def _by_task(parts: DataFrame, rows: DataFrame) -> GroupedData:
    """``rows`` grouped so that each part stays together and a task gets about :data:`TASK_SETS` of ``parts``."""
    tasks = max(1, parts.count() // TASK_SETS)
    return rows.withColumn("task", F.pmod(F.xxhash64("block", "group", "part"), F.lit(tasks))).groupBy("task")


def block_links(parts: DataFrame, classes: DataFrame, sets: DataFrame, documents: DataFrame, words: int = WORDS) -> DataFrame:
    """(a, b) links within each part of ``parts`` (block, group, part, class_id, asks), many parts a task."""
    # Written with all that the joins need, so that Spark knows how few rows there are and moves no more than these.
    parts = settle(parts.join(classes, "class_id"), "block-parts")
    # Four bytes a shingle: two that collide can only keep a set that has no link.
    sketches = sets.select("set_id", "doc_id", "n_shingles", F.transform("prefix", lambda x: F.hash(x)).alias("sketch"))
    described = parts.join(sketches, ["set_id", "doc_id"])
    possible = settle(_by_task(parts, described).applyInPandas(_possible_members, PARTS).distinct(), "possible-links")
    rows = possible.join(packed_texts(documents, possible), "doc_id").drop("doc_id")
    return settle(_by_task(possible, rows).applyInPandas(_tree_links(words), LINKS), "set-links")


def set_links(classes: DataFrame, sets: DataFrame, documents: DataFrame, words: int = WORDS) -> DataFrame:
    """(a, b) links between different sets; together they join all sets that similar pairs join.

    ``classes`` has class_id, set_id and a doc_id that has this set; ``sets`` are
    the :func:`document_sets` that they stand for.

    A block of more than :data:`BLOCK_SETS` sets is dealt into parts, each with
    the set that names the block. What that set does not link is then compared
    with every other part, so no pair of the block is left out.
    """
    blocks = settle(candidate_blocks(sets.join(classes, ["set_id", "doc_id"]).select("class_id", "prefix")), "similar-blocks")
    count = lambda rows, name: rows.groupBy("block").agg(F.ceil(F.count("*") / F.lit(BLOCK_SETS)).cast("int").alias(name))
    deal = lambda parts, seed: F.pmod(F.xxhash64("class_id", F.lit(seed)), F.col(parts)).cast("int")
    members = blocks.join(count(blocks, "parts"), "block").withColumn("part", deal("parts", 0))
    in_every = F.when(F.col("class_id") == F.col("block"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    columns = ["block", "group", "part", "class_id", "asks"]
    first = block_links(members.withColumns({"part": F.explode(in_every), "group": F.lit(0), "asks": F.lit(True)}).select(columns),
                        classes, sets, documents, words)

    split = settle(members.where("parts > 1"), "split-blocks")
    if split.isEmpty():
        return first
    roots = connected_components(first)
    mine, named = (roots.select(F.col("node").alias(key), F.col("root").alias(root)) for key, root in (("class_id", "root"), ("block", "block_root")))
    loose = split.join(mine, "class_id", "left").join(named, "block", "left").where(
        F.coalesce(F.col("root") != F.col("block_root"), F.lit(True)) & (F.col("class_id") != F.col("block")))
    loose = settle(loose.select("block", "class_id", "parts"), "loose-sets")
    # Loose sets ask in groups of bounded size, each group against each part.
    groups = count(loose, "groups")
    asking = loose.join(groups, "block").withColumns({"group": deal("groups", 1), "asks": F.lit(True)})
    asking = asking.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asked = split.join(groups, "block").withColumns({"group": F.explode(F.sequence(F.lit(0), F.col("groups") - 1)), "asks": F.lit(False)})
    # A set that asks its own part is in it already.
    pairs = asking.select(columns).unionByName(asked.select(columns)).groupBy("block", "group", "part", "class_id").agg(F.max("asks").alias("asks"))
    return first.unionByName(block_links(pairs, classes, sets, documents, words))


def similar_documents(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    ``component_id`` is the smallest doc_id reachable by links of similarity
    3/4 or more, the row's own included. Repeated rows have the same component.
    A text without words is linked with nothing. A row without doc_id gets the
    component of its text and never names one. Other columns are ignored.
    """
    sets = settle(document_sets(documents, shingle_counts(documents, words), words), "document-sets")
    known = sets.where("set_id is not null and doc_id is not null")
    firsts = known.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    firsts = settle(firsts.withColumn("class_id", F.monotonically_increasing_id()), "set-classes")
    roots = connected_components(set_links(firsts, known, documents, words))
    rooted = firsts.join(roots, F.col("class_id") == F.col("node"), "left").select(
        "set_id", "doc_id", F.coalesce("root", "class_id").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("set_id", "component_id")
    return sets.select("doc_id", "n_shingles", "set_id").join(components, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
