import itertools
import random

import numpy as np
import pandas as pd
import pytest

from millrace.llm import main_text, toxicity, warc
from millrace.session import fresh_dir

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="home">
<nav><ul><li><a href="/a">News</a></li></ul></nav><!-- x --><div class="ad">Buy now.</div><div id="cookie-notice"><p>We use cookies.</p></div>
<article><h1>Tea &amp; time</h1><p><b>First   paragraph<br>goes on.<p>Ti.</p><div class="comments"><p>Nice article, thank you very much.</p></div></article>
<aside><p>Read this too.</p></aside><form><p>Your name</p><input></form><footer>&copy; Shop</footer>"""


def test_main_text_keeps_the_article_only():
    assert main_text.main_text(PAGE) == "Tea & time\nFirst paragraph goes on.\nTi."
    for empty in (None, "", "<nav><a>Menu</a></nav>", "<script>never closed"):
        assert main_text.main_text(empty) == ""


def test_main_text_survives_names_that_only_mention_boilerplate():
    said = "The tea was grown on the hills above the river, and it was picked by hand in the early spring."
    article = f'<h2 id="related-work">Related work</h2><p>{said}</p><h2 id="comments">Comments</h2><p>{said}</p><h3 id=social-effects>Social effects</h3><p>{said}</p>'
    lines = ["Related work", said, "Comments", said, "Social effects", said]
    aside = '<div class="left-sidebar"><p>Read this too, it is new.</p></div><div id="related-posts"><article><p>More about coffee, too.</p></article></div>'
    for wrapper in ("<div>", '<div class="layout has-sidebar">', '<div class="sidebar right">', '<form id="page"><div class="widget">', '<main><div class="widget">'):
        for inner in ("article", "main"):
            page = f"<body>{wrapper}<{inner}>{article}</{inner}>{aside}</div></body>"
            assert main_text.main_text(page).split("\n") == lines, (wrapper, inner)
    comments = "".join(f'<article><p>{said}</p></article>' for _ in range(3))
    assert main_text.main_text(f'<div class="post">{article}</div><div class="comments">{comments}</div>').split("\n") == lines


def test_main_text_of_broken_and_very_long_pages():
    said = "The tea was grown on the hills above the river, and it was picked by hand in the early spring."
    many = " ".join(f'data-{i}="x"' for i in range(1000))
    for cut in (f'<div {many} title="cut o', f"<div {many}", "<a '>\" " * 50_000, "<!a " * 50_000, "<script " + many, "<p class='a"):
        assert main_text.main_text(f"<article><p>{said}</p>{cut}").startswith(said), cut[:30]
    assert main_text.main_text("<article>" + f"<p>{said}</p>" * 20_000) == "\n".join([said] * 20_000)


def test_main_text_without_form_controls_and_break_hints():
    page = "<article><p>A super<wbr>long word <button>Share <b>it</b></button>and <label for=x>Name</label><input id=x> more words stay here.</p><p>An <label>open label stays in the text.</p></article>"
    assert main_text.main_text(page) == "A superlong word and more words stay here.\nAn open label stays in the text."


def test_minimum_cut_equals_the_best_of_all_labellings():
    pick = random.Random(8)
    for _ in range(60):
        n = pick.randint(1, 8)
        gains = [pick.uniform(-3, 3) for _ in range(n)]
        edges = [(*pick.sample(range(n), 2), pick.uniform(0, 2)) for _ in range(pick.randint(0, 12) if n > 1 else 0)]
        cost = lambda kept: (sum(abs(g) for g, k in zip(gains, kept) if k != (g > 0)) + sum(w for a, b, w in edges if kept[a] != kept[b]))
        assert cost(main_text.minimum_cut(gains, edges)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


def test_archives_round_trip_with_segments_and_revisits(spark):
    long = "<p>" + "é€ text " * 9000
    rows = [(4, "http://a/1", "same"), (2, "http://a/2", "same"), (3, None, long), (9, "http://a/3", long), (5, "u", None), (6, "u\r\nX: y", ""), (None, "u", "lone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(pages, fresh_dir(spark, "warc"), segment_bytes=1000)
    found = {r.page_id: r for r in warc.resolved_pages(archives).collect()}
    assert {k: r.refers_to for k, r in found.items()} == {2: None, 4: 2, 3: None, 9: 3, 5: None, 6: 5, None: None}
    assert found[9].payload_bytes == found[3].payload_bytes == len(long.encode())
    assert found[4].payload_digest == found[2].payload_digest and found[4].record_type == "revisit"
    assert {bytes(r.payload).decode() for r in warc.read_pages(archives).collect() if r.payload is not None} == {"same", long, "", "lone"}


def test_repeated_page_rows_come_back_once_each(spark):
    long = "<p>" + "text " * 900
    rows = [(1, "u", "short")] * 3 + [(1, "v", "short"), (2, "u", "short"), (2, "u", "short")] + [(3, None, long)] * 3 + [(3, None, long + "new"), (4, "u", long)]
    pages = spark.createDataFrame(rows + [(None, "u", long)] * 2, "page_id long, url string, html string").repartition(3)
    sizes = [(i, len(html)) for i, _, html in rows] + [(None, len(long))] * 2
    for least_bytes, responses in ((0, 3), (1000, 8), (10**6, 13)):
        archives = warc.write_archives(pages, fresh_dir(spark, "warc"), segment_bytes=1000, least_bytes=least_bytes)
        found = warc.resolved_pages(archives).collect()
        assert sorted(((r.page_id, r.payload_bytes) for r in found), key=str) == sorted(sizes, key=str)
        assert sum(r.record_type == "response" for r in found) == responses
        assert warc.read_pages(archives).select("record_id").distinct().count() == len(sizes)


def test_a_missing_segment_is_an_error(spark):
    pieces = spark.createDataFrame([(1, "r", None, "u", 1, None, b"ab"), (None, "r", None, "u", 3, 6, b"ef")], warc.RECORD)
    with pytest.raises(Exception, match="incomplete record r"):
        warc.joined_segments(pieces).collect()
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nab\r\n0\r\n\r\n")


def test_segments_are_the_maximal_ones():
    def by_definition(scores, start=0):
        spans = [(sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        if not spans or max(spans)[0] <= 0:
            return []
        best = max(s[0] for s in spans)
        _, _, i, j = max((s for s in spans if s[0] == best), key=lambda s: s[1])
        return by_definition(scores[:i], start) + [(start + i, start + j, best)] + by_definition(scores[j:], start + j)

    pick = random.Random(9)
    for _ in range(300):
        scores = [pick.choice([-3.25, -2.5, -1.125, 1.0, 2.75, 4.5]) + pick.randrange(1000) / 2**20 for _ in range(pick.randint(0, 14))]
        assert [s[:2] for s in toxicity.segments(np.array(scores, float))] == [s[:2] for s in by_definition(scores)]


def test_toxic_texts_are_told_apart_from_clean_ones(spark):
    # the words are made up for this test
    pick = random.Random(10)
    clean, bad = [f"word{i}" for i in range(300)], ["zorkish", "zorkest", "blarg"]
    def text(toxic):
        words = [pick.choice(clean) for _ in range(60)]
        return " ".join(words[:30] + [pick.choice(bad) for _ in range(3 * toxic)] + words[30:])
    known = spark.createDataFrame([(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(None, 0), ("x", None)], "text string, toxic int")
    model = toxicity.fit(known)
    docs = spark.createDataFrame([(i, text(i % 2), 0.5) for i in range(60)] + [(100, None, 0.5), (102, "", 0.5)], "doc_id long, text string, SCORE double")
    for row in toxicity.rate_toxicity(docs.withColumn("_rated", docs["doc_id"]), model).collect():
        assert (row.score >= 0.5) == (row.doc_id % 2 == 1), row
    assert 0 <= toxicity.fit(known.where("toxic = 0")).rate_text("any")[0] < 0.5


def test_the_training_sample_is_bounded_and_free_of_blank_texts(spark):
    # made-up labels: one text in many copies, a fifth of them toxic, beside as many rows without words
    rows = [(i, "tea time", int(i % 5 == 0)) for i in range(4000)] + [(i, (None, "", " \n\u00a0\x1c")[i % 3], 0) for i in range(4000, 8000)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for id in ("doc_id", None):
        model = toxicity.fit(known, sample_rows=1000, id=id)
        assert 850 < model.counts["tea"][0] < 1150 and 0.15 < model.rate < 0.25


def test_units_are_handed_on_a_few_texts_at_a_time():
    batch = pd.DataFrame({"text": [f"word{n}" for n in range(250)], "label": [n % 2 for n in range(250)]})
    frames = list(toxicity.labelled_units(iter([batch])))
    assert [frame["label"].sum() > 0 for frame in frames] == [True] * 3
    made = {(unit, label) for frame in frames for unit, label in zip(frame["unit"], frame["label"])}
    assert made == {(unit, n % 2) for n in range(250) for unit in toxicity.units(f"word{n}")}
