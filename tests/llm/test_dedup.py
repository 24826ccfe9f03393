"""Duplicate removal against plain brute force."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from stratus.llm import jaccard_join, line_dedup, repeat_removal
from stratus.llm.perfect_hash import LineShard
from stratus.llm.prefix_tree import SetTree
from tests.llm.conftest import prose

WORD = re.compile("[^\x20\x09-\x0d]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_lines_match_brute_force(documents, texts):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    first = {}
    for i, text in texts:
        for line in (text or "").split("\n") if i is not None else ():
            first[key(line)] = min(first.get(key(line), i), i)
    want = Counter()
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 10 or first[key(x)] >= i]
        want[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    out = line_dedup.dedup_lines(documents)
    assert set(out.columns) == {*documents.columns, "n_dropped"}
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out.collect()) == want


def test_perfect_hash_is_minimal_and_knows_strangers():
    import numpy as np

    rng = np.random.default_rng(1)
    high, low = rng.integers(0, 2**63, (2, 5000)).astype(np.uint64)
    shard = LineShard.from_bytes(LineShard.build(high, low, np.arange(5000) + 1, np.arange(5000)).to_bytes())
    assert sorted(shard.slots(high, low)) == list(range(5000))
    counts, owners = shard.probe(high, low)
    assert (counts == np.arange(5000) + 1).all() and (owners == np.arange(5000)).all()
    assert (shard.probe(low, high)[0] == 0).all()


@pytest.mark.parametrize("block_sets", [512, 2])
def test_near_copies_match_brute_force(documents, texts, monkeypatch, block_sets):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block_sets)
    words = [WORD.findall(lower(t or "")) for _, t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    name = {g: min((i for (i, _), h in zip(texts, group, strict=True) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, len(s), name[g]) for (i, _), s, g in zip(texts, sets, group, strict=True))
    assert Counter(map(tuple, jaccard_join.similar_documents(documents).collect())) == want


def test_shingles_move_once_and_only_texts_asked_for_travel(spark):
    prefixes = spark.createDataFrame([(1, [7, 8]), (2, [8]), (3, [9])], "class_id bigint, prefix array<bigint>")
    blocks = jaccard_join.candidate_blocks(prefixes)
    assert blocks._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(shingle") == 1
    assert sorted(map(tuple, blocks.collect())) == [(1, 1), (1, 2)]
    texts = spark.createDataFrame([(k, f"text {k}") for k in range(100)] + [(None, "none")], "doc_id bigint, text string")
    packed = jaccard_join.packed_texts(texts, texts.where("doc_id % 10 = 3").select("doc_id"))
    assert sorted(r.doc_id for r in packed.collect()) == list(range(3, 100, 10))


def test_first_shingles_rule_out_no_similar_set():
    import numpy as np

    rng = np.random.default_rng(3)
    linked = ruled_out = 0
    for _ in range(400):
        a = rng.choice(2000, rng.integers(1, 200), replace=False)
        b = np.union1d(a[rng.random(len(a)) < rng.choice([0.2, 0.8, 0.95])], rng.choice(2000, rng.integers(1, 40)))
        sizes = np.array([len(a), len(b)])
        first = [np.sort(s)[: len(s) - (3 * len(s) + 3) // 4 + 1] for s in (a, b)]
        similar = 4 * len(np.intersect1d(a, b)) >= 3 * len(np.union1d(a, b))
        possible = bool(list(SetTree(first, sizes).links()))
        assert bool(list(SetTree([np.sort(a), b]).links())) == similar
        assert possible or not similar
        linked, ruled_out = linked + similar, ruled_out + (not possible)
    assert linked > 50 and ruled_out > 100


def long_repeats(texts):
    raws = [(i, (t or "").encode()) for i, t in texts]
    counts = Counter(b[k : k + 400] for _, b in raws for k in range(len(b) - 399))
    want = Counter()
    for i, b in raws:
        gone = bytearray(len(b))
        for k in range(len(b) - 399):
            if counts[b[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        spans = len(re.findall(b"\1+", bytes(gone)))
        want[i, bytes(x for x, g in zip(b, gone, strict=True) if not g), len(b), sum(gone), spans] += 1
    return want


def found_repeats(documents):
    return Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeat_removal.remove_repeats(documents).collect())


def test_long_repeats_match_brute_force(documents, texts):
    assert found_repeats(documents) == long_repeats(texts)


def test_a_passage_in_many_texts_does_not_fill_one_task(spark, monkeypatch):
    # Made up: one passage in all texts, half of which share more than the passage with one other text.
    passage = prose(1004, 30)
    texts = [(k, prose(k // 2 if k < 30 else k, 90) + passage + prose(100 + k // 2 if k < 30 else k, 20) + prose(200 + k, 60)) for k in range(60)]
    compare, limit = repeat_removal._repeats, 4 * (repeat_removal.SIZE - repeat_removal.PART + 1)

    def bounded(rows):
        assert rows.groupby("name")["n"].sum().max() <= limit
        return compare(rows)

    monkeypatch.setattr(repeat_removal, "TASK_RUNS", 4)
    monkeypatch.setattr(repeat_removal, "_repeats", bounded)
    assert found_repeats(spark.createDataFrame(texts, "doc_id bigint, text string")) == long_repeats(texts)


def test_empty_tables(no_documents):
    assert line_dedup.dedup_lines(no_documents).count() == 0
    assert jaccard_join.similar_documents(no_documents).count() == 0
    assert repeat_removal.remove_repeats(no_documents).count() == 0
