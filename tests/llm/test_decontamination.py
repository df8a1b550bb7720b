"""Planted benchmark passages in made-up documents, and all shared passages of the tables."""

from __future__ import annotations

import re

from tablesmith.llm.decontamination import contaminated, document_benchmark_matches, without_benchmark

ITEM = "If the baker Maria sells 12 loaves for 3 euros each and Maria gives 12 more away, how much does she earn today?"
DOCS = [
    (1, f"Some words before it. {ITEM} And after."),
    (2, "before " + ITEM.replace("Maria", "Kevin").replace("12", "40").replace("3", "7.5").replace("euros", "dollars")),
    (3, "x " + ITEM.replace("Maria sells 12", "Kevin sells 40").replace("gives 12", "gives 41")),
    (4, "the baker Maria sells 12 loaves and nothing else is shared with the question at all"),
    (5, ITEM.upper().replace(" ", "%%% ")),
    (6, None), (7, ""), (None, ITEM), (8, "fine " * 5000), (1, "another text under the same id, fine as it is"), (2, None),
]


def test_planted_passages(spark):
    docs = spark.createDataFrame([(*d, "x") for d in DOCS + DOCS[:1]], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(0, ITEM), (0, ITEM), (1, None), (2, "too short"), (None, ITEM)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()}
    assert found == {(1, 0), (2, 0), (5, 0), (None, 0)}
    kept = without_benchmark(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 7, 8]
    assert contaminated(docs.limit(0), items).count() == 0 and without_benchmark(docs, items.limit(0)).count() == len(DOCS) + 1


def test_short_items_at_any_place_and_in_any_case(spark):
    items = [(0, "Which river flows through the old town of Prague today?"), (1, "Who wrote the play Hamlet?"), (2, "and so")]
    texts = {i: f"{'word ' * i}{items[i % 2][1]} {'more ' * (i % 3)}" for i in range(10)}
    texts |= {i + 10: t.upper() for i, t in texts.items()} | {20: "and so on", 21: "who wrote the play"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(i, i % 2) for i in range(20)}


def test_a_shared_phrase_is_no_copy(spark):
    items = spark.createDataFrame([(0, "In 2010 Anna moved to Berlin and in 2015 she opened a shop")], "item_id long, text string")
    texts = ["In 1987 Peter moved to Vienna and in 1990 he retired", "In 1987 Clara moved to Vienna and in 1990 she opened a shop"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in contaminated(docs, items).collect()] == [1]


def test_whole_tables(spark, odd):
    words = lambda t: re.findall(r"[^\W\d_]+|\d+", (t or "").lower())
    items = {r.item_id: words(r.text) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect() if r.item_id is not None}
    runs = {}
    for i, w in items.items():
        for k in range(len(w) - 10):
            runs.setdefault(tuple(w[k : k + 11]), set()).add(i)
    expected = set()
    for r in spark.read.parquet(f"{odd}/documents.parquet").collect():
        w = words(r.text)
        expected |= {(r.doc_id, i) for k in range(len(w) - 10) for i in runs.get(tuple(w[k : k + 11]), ())}
    found = {(r.doc_id, r.item_id) for r in document_benchmark_matches(spark, odd).collect()}
    assert expected and expected <= found
    assert len(found - expected) <= 0.05 * len(found)
