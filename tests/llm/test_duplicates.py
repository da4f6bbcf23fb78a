import random
import re

import corpus_pipeline
from millrace.llm import decontamination, fingerprints, graph, line_dedup, simhash
from millrace.session import fresh_dir

SCHEMA = "doc_id long, text string, Fp int, items string, n_lines int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in texts], SCHEMA)


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def groups(pairs, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_loops(spark):
    pick = random.Random(3)
    links = [(i, i + 1) for i in range(20)] + [(100, n) for n in range(101, 140)] + [(7, 7)]
    links += [(pick.randrange(200, 300), pick.randrange(200, 300)) for _ in range(60)]
    found = {r.node: r.root for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert found == groups([p for p in links if p[0] != p[1]], nodes)


def test_links_connect_all_values_within_the_radius_also_across_tiles(spark):
    pick, values = random.Random(4), {0, -1}
    for _ in range(25):
        base = pick.getrandbits(64)
        for _ in range(12):
            for bit in pick.sample(range(64), pick.randint(0, 3)):
                base ^= 1 << bit
            values.add(base - 2**64 if base >> 63 else base)
    table = spark.createDataFrame([(v,) for v in values], "fp long")
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    expected = groups(near, values)
    for tree_size in (4096, 3):
        found = [tuple(r) for r in simhash.near_links(table, 3, tree_size).collect()]
        assert groups(found, values) == expected


def test_near_duplicates_with_nulls_repeats_and_blank_texts(spark):
    text = "The quick brown fox jumps over the lazy dog near the old river bank today"
    docs = documents(spark, [(5, text), (3, text.upper()), (3, text.upper()), (8, None), (9, " \n"), (None, text), (1, "other words here now")])
    found = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted([(5, 3), (3, 3), (3, 3), (8, 8), (9, 8), (None, 3), (1, 1)], key=str)
    assert {r.doc_id for r in simhash.one_of_each_group(docs).collect()} == {3, 8, None, 1}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_windows_mark_words_and_remove_documents(spark):
    item = " ".join(f"w{i}" for i in range(14))
    items = spark.createDataFrame([("b", item), ("a", item), ("short", "Tiny, item"), (None, "lost item"), ("none", None), ("marks", "...")], "item_id string, text string")
    docs = documents(spark, [(1, "x " + item.upper() + " y"), (2, " ".join(f"w{i}" for i in range(9))), (3, "a tiny-item"), (4, None), (5, ""), (None, item), (7, "lost item"), (7, "É kept")])
    found = {(r.doc_id, r.text): (r.n_words, r.n_hit, r["items"]) for r in decontamination.mark_benchmark_passages(docs, items).collect()}
    assert found[1, "x " + item.upper() + " y"] == (16, 14, ["a", "b"])
    assert found[2, " ".join(f"w{i}" for i in range(9))] == (9, 0, [])
    assert found[3, "a tiny-item"] == (3, 2, ["short"]) and found[4, None] == (0, 0, []) and found[None, item][1] == 14
    assert found[7, "lost item"] == (2, 2, []) and found[7, "É kept"] == (2, 0, [])
    clean = decontamination.without_benchmark_documents(docs, items)
    assert clean.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in clean.collect()) == [(2, " ".join(f"w{i}" for i in range(9))), (4, ""), (5, ""), (7, "É kept")]
    assert decontamination.without_benchmark_documents(docs, items.limit(0)).count() == 8


def test_benchmark_windows_too_many_to_broadcast(spark, monkeypatch):
    """The same hits, and no exchange carries the words of a whole text."""
    item = " ".join(f"w{i}" for i in range(30))
    items, docs = spark.createDataFrame([("a", item)], "item_id string, text string"), documents(spark, [(1, "x " + item), (2, "no hit"), (3, item[:-9])])
    expected = sorted(map(tuple, decontamination.mark_benchmark_passages(docs, items).select("doc_id", "n_hit", "items").collect()))
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    hits = decontamination.passage_hits(docs, items)
    plan = hits._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join Inner"):].split("\n")[1]
    assert "Project" in joined and "words#" not in joined.split("AS ")[-1] and "found#" in joined
    assert sorted(map(tuple, decontamination.mark_benchmark_passages(docs, items).select("doc_id", "n_hit", "items").collect())) == expected


def test_lines_stay_only_in_their_first_document(spark):
    pick = random.Random(6)
    lines = ["", "short", "a line that repeats", "A LINE that repeats \t", "another long line", "Übergrößen sind da", "übergrößen sind da", "0123456789", "012345678"]
    texts = [(i * 7, "\n".join(pick.choice(lines) + pick.choice(["", "", str(i)]) for _ in range(pick.randint(1, 6)))) for i in range(40)]
    docs = documents(spark, texts + [(1000, None), (None, "a line that repeats")])
    runs = line_dedup.LineRuns(spark, fresh_dir(spark, "runs"), fan_in=2)
    for batch in line_dedup.id_batches(docs, 5):
        runs.absorb(batch)
    assert sum(map(len, runs.levels)) < 5
    found = {r.doc_id: r for r in line_dedup.drop_seen_lines(docs, runs).collect()}
    key, first = lambda line: low(line.strip(" \t\n\x0b\x0c\r")), {}
    for i, text in texts:
        for line in text.split("\n"):
            first.setdefault(key(line), i)
        kept = [line for line in text.split("\n") if len(key(line)) < 10 or first[key(line)] == i]
        assert found[i].text == "\n".join(kept) and found[i].n_lines - found[i].n_dropped == max(len(kept), 0)
    assert (found[1000].text, found[1000].n_lines) == ("", 1) and found[None].text == "a line that repeats"


def test_fingerprints_follow_edits_and_order(spark):
    pick = random.Random(7)
    words = [f"w{pick.randrange(10**6)}" for _ in range(400)]
    text = " ".join(words)
    docs = documents(spark, [(1, text), (2, text), (5, " ".join(words[200:] + words[:200])), (6, None), (7, ""), (9, "one"), (None, text)])
    found = {r.doc_id: r for r in fingerprints.edit_likeness(docs).collect()}
    assert len(found) == 7 and found[1].fingerprint == found[2].fingerprint and found[1].near_next == 1
    # with the halves swapped, about half of the pairs change their order
    assert 0.3 < found[2].near_next < 0.7 and found[5].near_next == 0 and found[6].near_next == 1
    quarter = len(text) // 4
    assert found[1].edited_text == text[:-quarter] + text[:quarter] and 0.15 < found[1].near_edited < 0.9
    assert found[9].edited_text == "one" and found[None].near_next is None
    one = fingerprints.edit_likeness(docs.where("doc_id = 9")).first()
    assert one.near_next == 1 and fingerprints.edit_likeness(docs.limit(0)).count() == 0


def test_fingerprints_of_short_texts_notice_swapped_halves(spark):
    pick, texts = random.Random(11), []
    for n in (20, 40, 77, 100) * 5:
        words = [f"w{pick.randrange(10**6)}" for _ in range(n)]
        texts += [" ".join(words), " ".join(words[n // 2:] + words[:n // 2])]
    found = fingerprints.edit_likeness(documents(spark, enumerate(texts))).where("doc_id % 2 = 0").orderBy("doc_id").collect()
    for k in range(4):
        assert 0.25 < sum(r.near_next for r in found[k::4]) / 5 < 0.65
    assert all(len(r.fingerprint) == 8 * fingerprints.BINS for r in found)


def test_ranges_of_uneven_ids_hold_about_equally_many_rows(spark):
    docs = spark.range(3000).union(spark.createDataFrame([(10**15,), (None,)], "id long")).selectExpr("id as doc_id", "'x' as text")
    placed, _ = fingerprints.beside_next(docs)
    assert placed.groupBy("bucket").count().agg({"count": "max"}).first()[0] < 600
    assert placed.where("not guest").count() == 3002


def test_stages_keep_columns_named_like_their_results(spark, scratch):
    docs = spark.createDataFrame([(i, f"tea number {i}\nthe same long line", 7.5, 8, 9, 10) for i in range(4)],
                                 "doc_id long, text string, Score double, passages int, n_lines int, n_dropped int")
    spark.createDataFrame([(0, 0), (1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_repeated_lines):
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns and [tuple(r)[2:] for r in kept.collect()] == [(7.5, 8, 9, 10)] * 4
