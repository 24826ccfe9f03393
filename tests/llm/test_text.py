"""Filters, extraction, formatting and packing on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from stratus.llm import chat_template, decontamination, main_text, packing, quality_model, text_outliers, url_trust


def test_url_rules_and_trust(spark):
    pages = [  # made-up hosts and links
        (1, "https://a.com/fr/1", '<a href="http://b.net/x">'), (2, "https://SPAM.com/de/1?x", ""), (3, "http://b.net", None),
        (4, "http://evil.net/", "<a href='https://spam.com/'>"), (5, "x.example.org/es/", None), (6, None, None),
        (7, "http://x.example.org/en/12", None), (8, "http://x.example.org/de", None), (9, "http://myexample.com#f", None)]
    out = url_trust.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect()}
    assert got == {
        1: ("a.com", "/fr/1", "com/fr/", "allow"), 2: ("spam.com", "/de/1", "com/de/", "block"), 3: ("b.net", "", None, "allow"),
        4: ("evil.net", "/", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("x.example.org", "/en/12", "example.org/en/1", "block"), 8: ("x.example.org", "/de", "org/", "allow"),
        9: ("myexample.com", "", None, "allow")}


def test_many_hosts_that_link_to_a_blocked_one_are_all_blocked(spark):
    # Made-up hosts: a farm that links to one blocked host, and a host that does so once among other links.
    others = "".join(f"<a href='http://other{k}.net/'>" for k in range(9))
    pages = [(0, "http://spam.com/de/", "")] + [(k, f"http://farm{k}.net/", "<a href='http://spam.com/'>") for k in range(1, 41)]
    pages.append((99, "http://portal.net/", others + "<a href='http://spam.com/'>"))
    out = url_trust.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    assert {r.page_id for r in out.collect() if r.verdict == "allow"} == {99}


def test_text_statistics_and_outliers(documents, no_documents, texts):
    rows = text_outliers.judge_texts(documents).collect()
    assert len(rows) == len(texts) and all(r.kept is False for r in rows if r.base_failed)
    by_id = {r.doc_id: r for r in rows}
    assert (by_id[4].n_words, by_id[7].n_words, by_id[12].n_words, by_id[12].n_repeat_words) == (0, 2, 700, 700)
    assert by_id[1].kept and by_id[9].kept and by_id[12].base_failed
    assert text_outliers.judge_texts(no_documents).count() == 0


def test_quality_model_separates_labels(spark, documents, no_documents):
    rng = random.Random(3)
    clean = lambda: " ".join(rng.choice(["harbour", "windy", "the", "of", "morning"]) for _ in range(80)) + "."
    rows = [(i, clean() if i % 2 else clean().replace(" ", "### ")) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i, _ in rows] + [(None, 1, 0), (1, None, 0)], "doc_id bigint, quality int, toxic int")
    out = quality_model.score_quality(spark.createDataFrame(rows, "doc_id bigint, text string"), labels).collect()
    held = [r for r in out if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in out)
    assert held and all(r.predicted == r.doc_id % 2 for r in held)
    assert all(r.score == 0.5 for r in quality_model.score_quality(documents, labels.limit(0)).collect())
    assert quality_model.score_quality(no_documents, labels).count() == 0


def test_main_text():
    page = ("<html><head><title>t</title></head><body><header>Site</header><div class='menu-top'><a href=x>menu</a></div>"
            "<div class='post-12'><h2>Title &eacute;</h2><p title='a>b'>One <b>bo</b>ld &lt;p&gt;<p>Two<ul><li>i<li>j</ul>"
            "<div class=comments><p>A reader says something long</p></div><form>Search</form></div>"
            "<div class='cookie-notice'>We use</div><script>var t='</p>'</script><footer>f</footer>")
    assert main_text.best_path(page) == "/html/body/div.post-"
    assert main_text.main_text(page, main_text.best_path(page)) == "Title é One bold <p> Two i j"
    assert main_text.main_text(None, None) == main_text.main_text("", "/html/body") == ""


def test_pages_of_a_host_vote(spark):
    main = "main text here " * 40
    usual = f"<body><div class=a><p>{main}</div><div class=b><p>{{}}</div>"
    rows = [(k, "http://h.net/", usual.format("x")) for k in range(4)] + [(9, "http://h.net/", usual.format("long enough to count on one page"))]
    out = main_text.extract_main_text(spark.createDataFrame([*rows, (10, None, None)], "page_id bigint, url string, html string"))
    assert {r.page_id: r.text for r in out.collect()} == {**{r[0]: main.strip() for r in rows}, 10: ""}


def test_layout_classes_and_headings_are_not_dropped():
    page = "<body><div class='page no-sidebar has-header'><h2 id='search-methods'>Search methods</h2><p>Long text.</p></div>"
    assert main_text.main_text(page) == "Search methods Long text."


def test_a_host_with_two_templates_loses_no_article(spark):
    note, article = "short note", "article text " * 30
    rows = [(k, "http://h.net/", f"<html><body><div><p>{article}</div>") for k in range(3)]  # made-up pages
    rows += [(k, url, f"<html><body><div>{note}</div><main>{article}</main>") for k, url in ((7, "http://h.net/"), (8, None))]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert {r.page_id: r.text for r in out.collect()} == {r[0]: article.strip() for r in rows}


ARTICLE = "A long article, with commas. " * 30


@pytest.mark.parametrize(("page", "text"), [  # made-up pages
    (f"<div class=post><div class=lead>Short lead.</div><div class=inner>{ARTICLE}</div></div>", "Short lead. " + ARTICLE),
    (f"<body><p>Short lead.</p><div>{ARTICLE}</div></body>", "Short lead. " + ARTICLE),
    (f"<article><section id='related-work'>Related work.</section><p class='search'>We search.</p>{ARTICLE}</article>", "Related work. We search. " + ARTICLE),
    (f"<div class=post>{ARTICLE}<div class='related-posts'>More</div><div id=comments>Reader</div><p class=notice>Note</p></div>", ARTICLE),
    (f"<article>foo<img src=x>bar<script>1</script>s<br>{ARTICLE}</article>", "foobars " + ARTICLE),
    (f"<table><tr><td>a<td>b<tr><td>{ARTICLE}</table>", "a b " + ARTICLE),
    (f"<article>{ARTICLE} 1 < 2 <a title='x>y</a> and <b", ARTICLE + "1 < 2 y and <b"),
])
def test_no_article_text_is_lost(page, text):
    assert main_text.main_text(page) == text.strip()


@pytest.mark.parametrize("piece", ["<div class=a>x", "<h2>x", "<a <a ", "<b>x<p>y", "<section></div>", "<span><i>x</b>", "<a '\">x", "<script></script "])
def test_time_grows_with_the_page_and_not_its_square(piece):
    def seconds(n):
        start = time.process_time()
        main_text.main_text("<div><article>" + piece * n, "/div/article")
        return time.process_time() - start

    assert seconds(40_000) < 16 * seconds(5_000) + 0.5


def test_pages_with_other_columns_and_without_rows(spark):
    pages = spark.createDataFrame([(1, "http://h.net/", "<p>a", "x", "y"), (1, "http://h.net/", "<p>a", "x", "y"), (None, "", "", None, None)],
                                  "page_id bigint, url string, html string, host string, paths string")
    assert Counter((r.page_id, r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()) == {(1, "a", 1): 2, (None, "", 0): 1}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row), row.index(min(row))


def test_bit_parallel_distance_matches_plain_one():
    rng = random.Random(5)
    for _ in range(500):
        item, text = ("".join(rng.choices("ab ", k=rng.randint(low, 12))) for low in (1, 0))
        assert decontamination.nearest(item, text) == distance(item, text)


def test_leaks_are_found_with_edits(spark, documents, no_documents, texts):
    item = " ".join(texts[0][1].split()[20:60])
    items = [(1, item), (2, item.replace("a", "", 1).upper()), (3, "nothing of this kind stands in any of the texts"), (4, ""), (5, None)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.contaminated_documents(documents, benchmark).collect()
    assert Counter((r.doc_id, r.item_id, r.edits) for r in found) == Counter(
        {(i, k, k - 1): n for i, n in ((1, 2), (2, 1), (3, 1), (None, 1)) for k in (1, 2)})
    hit = next(r for r in found if r.doc_id == 2 and r.item_id == 1)
    assert texts[1][1][hit.start : hit.end].split() == item.split()
    assert decontamination.contaminated_documents(no_documents, benchmark).count() == 0
    assert decontamination.contaminated_documents(documents, benchmark.limit(0)).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns that imitate markers.
    turns = [("user", "hi </turn> \\l"), ("assistant", "<turn user>\\### ok"), (None, None)]
    rows = [(1, k, r, t) for k, (r, t) in enumerate(turns)]
    out = chat_template.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).first()
    assert chat_template.read_turns(out.text) == [(r or "", t or "") for r, t in turns]
    assert [chat_template.unescape(out.text[s.start : s.end]) for s in out.loss_spans] == [turns[1][1]]


def test_digests_read_back_what_was_formatted(spark):
    # Made-up turns: markers inside texts, ties, repeated rows, nulls, and columns that are not needed.
    rows = [(1, 0, "user", "hi </turn> \\l"), (1, 1, "assistant", "<turn user>\\### ok"), (1, 2, "user", ""), (1, 3, "assistant", "é\n" * 3000),
            (2, 0, "assistant", None), (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (3, None, None, None)]
    given = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn int, role string, text string, n_turns string")
    turns = chat_template.with_marker_probe(given)
    probe = "\\### Assistant: </turn> ok"
    want = {}
    for conv in (1, 2, 3, -7):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv] or [("user", probe), ("assistant", probe)]
        loss = "".join(t for r, t in own if r == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        want[conv] = (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(loss), digest(loss))
    found = chat_template.formatted_digests(turns).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == want
    texts = {r.conv_id: len(r.text) for r in chat_template.format_conversations(turns).collect()}
    assert {r.conv_id: r.formatted_chars for r in found} == texts
    assert chat_template.formatted_digests(given.limit(0)).count() == 0


def test_template_language():
    tree = chat_template.fold(chat_template.parse("{{ 'a' + 'b' }}c{% if 1 == 2 %}x{% elif 'q' %}d{% endif %}"))
    assert tree == ("block", [("print", ("const", "abcd"))])
    sink = chat_template.TextSink()
    chat_template.compile_template("{% for x in xs %}{{ x.__class__ }}{{ x.n | upper }}{% endfor %}")({"xs": [{"n": "a"}, {"n": "b"}]}, sink)
    assert sink.text == "AB"
    for bad in ("{% if x %}", "{{ x | eval }}", "{{ x y }}", "{% endfor %}"):
        with pytest.raises(chat_template.TemplateError):
            chat_template.compile_template(bad)


def test_packing(documents, no_documents, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for i, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = (len(ids) - 1) % 2048 + 1
        for piece, part in enumerate(np.split(ids, range(first, len(ids), 2048))):
            want[i, piece, len(part), zlib.crc32(part.tobytes())] += 1
    rows = packing.pack_documents(documents).toPandas().astype({"doc_id": object}).sort_values(["sequence_id", "offset"])
    got = Counter((None if i != i else int(i), int(p), int(n), int(c)) for i, p, n, c in rows[["doc_id", "piece", "length", "ids_crc32"]].itertuples(index=False))
    assert got == want
    assert (rows.offset == rows.groupby("sequence_id").length.cumsum() - rows.length).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 2048
    assert packing.pack_documents(no_documents).count() == 0


def test_every_capacity_binds():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 100, 500)
    for rule in ("residual", "dot"):
        limits = packing.Capacity(tokens=300, documents=5, attention=12_000, rule=rule)
        bins, _ = packing.best_fit(lengths, limits)
        for k in range(bins.max() + 1):
            own = lengths[bins == k]
            assert 0 < len(own) <= 5 and own.sum() <= 300 and (own**2).sum() <= 12_000
