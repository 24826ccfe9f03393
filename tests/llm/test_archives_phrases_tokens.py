"""Web archives, collocations and token alignment against plain versions of the same rules."""

from __future__ import annotations

import gzip
import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stratus.llm import phrases, token_alignment, warc
from stratus.session import new_run_dir

# --- archives ---------------------------------------------------------------------

#: Made-up pages: equal payloads, repeated and missing ids, a url with a line end, no html.
PAGES = [
    (3, "http://a/1", "x" * 300), (1, "http://a/2\r\nWARC-Type: fake", "x" * 300), (2, None, "x" * 300), (2, None, "x" * 300),
    (1, "http://a/2", "x" * 300), (None, "http://b", "x" * 300), (4, "http://b", None), (5, "http://c", ""),
    (6, "http://c", "é" * 49), (7, "http://c", "é" * 49), (8, "http://c", "é" * 50), (9, "http://c", "é" * 50),
    (10, "http://d", "WARC/1.1\r\n\r\n" * 90_000), (-7, "http://d", "y" * 100),
]


def test_pages_come_back_from_archives(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id bigint, url string, html string, digest string")
    path = new_run_dir(spark, "test-archive")
    warc.write_warc(warc.page_records(pages), path)
    first = {}
    for i, _, html in PAGES:
        if i is not None and len((html or "").encode()) >= 100:
            first[html] = min(i, first.get(html, i))
    want = Counter()
    for i, _, html in PAGES:
        data, again = (html or "").encode(), i is not None and first.get(html, i) < i
        want[i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[html] if again else None] += 1
    assert Counter(map(tuple, warc.archived_pages(spark, path).collect())) == want
    found = warc.read_warc(spark, path, ["record_id", "target_uri"]).where("target_uri = 'http://d' and record_id like '<urn:page:1%'")
    assert [tuple(r) for r in found.collect()] == [("<urn:page:10>", "http://d")]
    assert " Filter " not in found._jdf.queryExecution().executedPlan().toString()


def test_no_pages_make_an_empty_archive(spark):
    path = new_run_dir(spark, "test-archive")
    warc.write_warc(warc.page_records(spark.createDataFrame([], "page_id bigint, url string, html string")), path)
    assert warc.archived_pages(spark, path).count() == 0


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_archives_of_other_tools_are_read(spark, tmp_path, pack):
    # Made up: a plain text record, then a response with a long payload.
    records = [b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"]
    block = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n" + b"z" * 9000
    records.append(b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http; msgtype=response\r\n"
                   b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n")
    (tmp_path / "other.warc").write_bytes(b"".join(map(pack, records)))
    read = warc.read_warc(spark, str(tmp_path), ["record_type", "payload_bytes", "payload"])
    assert {(r[0], r[1], bytes(r[2])) for r in read.collect()} == {("warcinfo", 5, b"hello"), ("response", 9000, b"z" * 9000)}
    assert [r[0] for r in read.where("record_type = 'response'").select("payload_bytes").collect()] == [9000]


# --- collocations -----------------------------------------------------------------


def plain_phrases(rows, min_count, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    found = []
    for lang, c in counts.items():
        scored = []
        for p, a in c.items():
            longer = max((c[q] for q in c if len(q) == 3 and p in (q[:2], q[1:])), default=0) if len(p) == 2 and a >= min_count else 0
            if len(p) > 1 and a >= min_count and not (longer >= min_count and 100 * longer >= 50 * a):
                score, k = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, x, y, words[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:top])]
    return set(found)


@pytest.mark.parametrize("group_suffixes", [2_000_000, 40])
def test_phrases_match_plain_counts(spark, texts, group_suffixes):
    rng = np.random.default_rng(5)
    few = ["a", "B", "\x01c", "é", "d\x00", "e,", "f\n"]
    rows = [(["en", None, "de"][k % 3], " ".join(rng.choice(few, 60))) for k in range(40)]
    rows += [("en", t if t and len(t) < 5000 else None) for _, t in texts]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    got = phrases.mine_phrases(table, min_count=4, top=25, group_suffixes=group_suffixes)
    assert {tuple(r) for r in got.collect()} == plain_phrases(rows, 4, 25)


def test_no_texts_have_no_phrases(no_documents):
    assert phrases.mine_phrases(no_documents).count() == 0


# --- tokens -------------------------------------------------------------------------


def test_products_match_dense_matrices():
    rng = np.random.default_rng(2)
    dense = [rng.random(s) < 0.3 for s in ((7, 9), (9, 5))]
    left, right = (token_alignment.Incidence(np.r_[0, d.sum(1).cumsum()], np.nonzero(d)[1], d.shape[1]) for d in dense)
    want = dense[0].astype(int) @ dense[1].astype(int)
    rows, columns, values = left.times(right)
    got = np.zeros_like(want)
    got[rows, columns] = values
    assert (got == want).all() and left.additions_with(right) == want.sum()


def test_alignment_matches_plain_overlaps(documents, texts, monkeypatch):
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    monkeypatch.setattr(token_alignment, "BLOCK_ENTRIES", 1000)
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The printable letters that stand for bytes, in the order of the bytes they stand for.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(c): c for c in plain} | {chr(256 + k): c for k, c in enumerate(x for x in range(256) if x not in plain)}
    assert set(letters) == set(ByteLevel.alphabet())

    def spans(tokens):
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        return [(i, e - len(t), e) for (i, t), e in zip(tokens, ends)]

    found, documents_with = [], Counter()
    for i, text in texts:
        in_a = [(t, bytes(letters[c] for c in a.id_to_token(t))) for t in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        in_b = [(t, bytes([int(b.id_to_piece(t)[3:-1], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode()) for t in b.encode(text or "")]
        if not text or len({b"".join(t for _, t in side) for side in (in_a, in_b)} | {b" " + text.encode()}) > 1:
            found.append((i, 0, 0, [], ""))
            continue
        in_a, in_b = spans(in_a), spans(in_b)
        links, k = [], 0
        for x, s, e in in_a:
            while in_b[k][2] <= s:
                k += 1
            links += [(x, y) for y, s2, e2 in in_b[k : k + e - s + 1] if s2 < e and s < e2]
        documents_with.update(set(links))
        cuts, groups, last = sorted({e for *_, e in in_a} & {e for *_, e in in_b}), [], 0
        side = [iter(in_a), iter(in_b)]
        for cut in cuts:
            parts = []
            for tokens in side:
                ids = []
                for x, _, e in tokens:
                    ids.append(str(x))
                    if e == cut:
                        break
                parts.append(",".join(ids))
            groups.append("|".join(parts))
        found.append((i, len(in_a), len(in_b), links, ";".join(groups)))
    best = Counter()
    for (x, _), n in documents_with.items():
        best[x] = max(best[x], n)
    want = Counter(
        (i, n_a, n_b, groups.count("|"), len(links), sum(documents_with[p] == best[p[0]] for p in links),
         sum(documents_with[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for i, n_a, n_b, links, groups in found)
    got = token_alignment.align_tokenizers(documents).drop("n_group_links")
    assert Counter(map(tuple, got.collect())) == want


def test_no_documents_align(no_documents):
    assert token_alignment.align_tokenizers(no_documents).count() == 0


def test_group_links_are_counted_without_making_them():
    ids = np.zeros(6, np.int64)
    found = token_alignment.Alignment.of(ids, ids[:4], np.array([2, 1, 3, 1, 1, 1]), np.array([1, 5, 1, 2]))
    left, right = found.group_links()
    assert sorted(zip(left.tolist(), right.tolist())) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0), (2, 1), (3, 2), (4, 3), (5, 3)]
    assert found.n_group_links() == 9
