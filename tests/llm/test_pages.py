"""Page, URL and vector operators on small rows made up for the tests."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from emporia.llm import page_text, url_filter, vector_index, web_archive

RULES = [("allow", "org/"), ("block", "bad.org/x"), ("block", "com/de/")]


def test_loser_tree_merges():
    rng = random.Random(4)
    for n in range(30):
        runs = [sorted(rng.choices(range(40), k=rng.randrange(8))) for _ in range(n)]
        assert list(web_archive.LoserTree(runs)) == sorted(x for r in runs for x in r)


def test_archives_round_trip_in_global_order(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "ENTRIES_PER_RANGE", 10)
    long = "<p>é\r\n\r\nWARC/1.1</p>" * 100
    rows = [(i, f"https://h{i % 7}.example.com/{i % 3}?q=é", random.Random(i).choice([long, long + "x", "short", "", None])) for i in range(60)]
    rows += [(60, None, long), (61, "no scheme\nhere", "short"), rows[5]]
    index = web_archive.archive_and_index(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(0))).collect()
    best: dict[str, int] = {}
    for i, _, html in rows:
        if len((html or "").encode()) >= 1000:
            best[html] = max(i, best.get(html, -1))
    want = [(i, len(b := (html or "").encode()), hashlib.sha1(b).hexdigest(), *(("revisit", best[html]) if best.get(html, i) != i else ("response", None))) for i, _, html in rows]
    key = lambda r: (r[0], r[1])
    assert sorted([(r.capture_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in index], key=key) == sorted(want, key=key)
    ordered = [(r.url_key, r.captured, r.capture_id) for r in sorted(index, key=lambda r: (r.range, r.place))]
    assert ordered == sorted(ordered) and len({r.range for r in index}) > 1


def test_archives_take_any_ids_and_write_dates_in_utc(spark):
    import datetime as dt

    at = dt.datetime(2026, 3, 2, 5, tzinfo=dt.timezone.utc)
    rows = [(10**18, "http://a.org/", "x" * 2000, at), (10**18 + 1, "http://a.org/", "x" * 2000, None), (-5, None, "é", at), (None, "http://b.org/", "y", at)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, seen timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = {r.capture_id: r for r in web_archive.archive_and_index(table, captured="seen").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {i: (r.record_type, r.refers_to, r.captured) for i, r in got.items()} == {
        10**18: ("revisit", 10**18 + 1, "2026-03-02T05:00:00Z"), 10**18 + 1: ("response", None, "1970-01-01T00:00:00Z"),
        -5: ("response", None, "2026-03-02T05:00:00Z")}
    assert web_archive.archive_and_index(table.limit(0)).count() == 0


def test_rules_then_model_judge_urls(spark):
    rng = random.Random(8)
    urls = [f"https://a{i}.org/news/{rng.randrange(99)}" for i in range(60)] + [f"http://casino{i}.com/de/win-{rng.randrange(99)}" for i in range(60)]
    asked = ["https://b.net/news/5", "http://casino77.net/win-3", None, "nothing", "HTTP://BAD.ORG/x/1?y", "http://x.bad.org/y#z", "http://org"]
    rows = spark.createDataFrame(list(enumerate(urls + asked)), "page_id long, url string").withColumn("score", F.lit("own"))
    got = {r.page_id: r for r in url_filter.judge_urls(rows, RULES).select("page_id", "judged.*").collect()}
    tail = [(got[120 + i].host, got[120 + i].path, got[120 + i].rule, got[120 + i].verdict) for i in range(len(asked))]
    assert tail[0] == ("b.net", "/news/5", None, "allow")
    assert tail[1] == ("casino77.net", "/win-3", None, "block")
    assert tail[2][:3] == tail[3][:3] == ("", "", None)
    assert tail[4] == ("bad.org", "/x/1", "bad.org/x", "block")
    assert tail[5] == ("x.bad.org", "/y", "org/", "allow")
    assert tail[6][:3] == ("org", "", None)
    assert url_filter.judge_urls(rows.limit(0), RULES).count() == 0


def test_main_text_leaves_the_rest_out(spark):
    body = " ".join(["A paragraph with quite a few words in it, as articles have."] * 3)
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site name</header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">{body}</div><article><h1>Head &amp; line</h1><p>One<b>two</b>\n three.<p>{body}<script>var a="<p>no</p>"</script>
      <aside>{body}</aside><p>Of.</p><section class="comments"><p>{body}</p></section></article><form>Mail <input></form><footer>&copy; {body}</footer>"""
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "plain < text"), (5, "<article>" + "<p>word</p>" * 5000)], "page_id long, html string")
    got = {r.page_id: r.text for r in page_text.extract_pages(rows).collect()}
    assert got[1] == f"Head & line Onetwo three. {body} Of."
    assert got[2] == got[3] == "" and got[5] == " ".join(["word"] * 5000)


def test_main_text_survives_names_of_layouts():
    body = " ".join(["A paragraph with quite a few words in it, as articles have."] * 3)
    tree = page_text.Tree(*page_text.labelled_blocks())
    other = f'<div class="site-header"><p>{body}</p></div><div id="comments-area"><p>{body}</p></div><div class="related-posts"><p><a href=/>More</a></p></div>'
    for names in ("layout has-sidebar", "content with-sidebar", "site has-header-image", "page--no-footer", "sidebar-open"):
        for tag in ("article", "main", "div"):
            page = f'<body><div class="{names}"><{tag}><p>{body}</p><p>{body}</p></{tag}>{other}</div></body>'
            assert page_text.main_text(page, tree) == f"{body} {body}", (names, tag)
    for tag in ("article", "main"):
        assert page_text.main_text(f'<div class="widget"><{tag}><p>{body}</p><p>{body}</p></{tag}></div>', tree) == f"{body} {body}"
    comments = f'<article><p>{body}</p><div class="comments"><article><p>{body}</p></article></div></article>'
    assert page_text.main_text(comments, tree) == body


def test_main_text_of_valid_but_unusual_pages():
    body = " ".join(["A paragraph with quite a few words in it, as articles have."] * 3)
    tree = page_text.Tree(*page_text.labelled_blocks())
    pages = {
        f"<html><head><title>T</title><meta charset=utf-8><body><nav>x</nav><article><p>{body}</article>": body,
        f"<head><title>T</title><p>{body}</p>": body,
        f"<article><svg/><p>{body}</p><svg><text>no</text></svg></article>": body,
        f"<form action=/><div><h1>Head line here</h1><p>{body}</p><p>{body}</p></div></form>": f"Head line here {body} {body}",
        f"<article><p>{body}</p><form><p>Leave a reply</p></form></article>": body,
        f'<article><p>{body}</p></article><ol class="commentlist"><li>{body}</ol>': body,
        f'<table><tr><td class="sidebar"><p>{body}</p><td><p>{body}</p><p>{body}</table>': f"{body} {body}",
        f'<article><p>{body}</p><p class="advert">{body}<p>{body}</article>': f"{body} {body}",
        f"<article><ul><li class=ad>{body}<li>{body}</ul></article>": body,
        # No part has a name: words and links of each block and its neighbours decide.
        f"<div><a href=/>Home</a></div><div><a href=/>News today</a></div><h1>Head line of it</h1><p>{body}</p><p>{body}</p>"
        "<div><a href=/>More on this</a></div><div>All rights reserved</div>": f"Head line of it {body} {body}",
    }
    for page, want in pages.items():
        assert page_text.main_text(page, tree) == want, page[:60]


def test_broken_markup_takes_time_in_proportion():
    import time

    for part in ("<script ", "<a '", "<a \"", "<!--", "<div>", "</div>", "<li><div>", "<p><form>", "<svg>", "<", "<td class=ad><div>"):
        took = []
        for n in (4_000, 64_000):
            start = time.process_time()
            page_text.blocks_of(part * n)
            took.append(time.process_time() - start)
        assert took[1] < 80 * took[0] + 0.5, part  # 16 times the page; a square would be 256


def test_nearest_vectors_reach_the_recall(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "BLOCK", 50)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 16))
    x[100:300] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [1.0, None] * 8), (604, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cell", F.lit(1))
    got: dict[int, list] = {}
    for r in vector_index.nearest_rows(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 20):
        scores = unit @ unit[q]
        scores[q] = -9
        assert [r.rank for r in got[q]] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - scores[r.vec_id]) < 1e-12 for r in got[q])
        hits += len({r.vec_id for r in got[q]} & set(np.lexsort((np.arange(600), -scores.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 150
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in vector_index.nearest_rows(few, F.col("vec_id") == 0).collect()] == [(0, 1)]
    assert vector_index.nearest_rows(few.limit(0), F.lit(True)).count() == 0
