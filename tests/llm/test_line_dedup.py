"""Repeated lines against brute force over made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tablesmith.llm.line_dedup import drop_repeated_lines, edit_distance, long_lines, near_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def edited(line, rng, edits):
    for _ in range(edits):
        i = rng.randrange(len(line) + 1)
        line = line[:i] + rng.choice(["", "x", "é", "😀"]) + line[i + rng.randint(0, 1) :]
    return line


def test_banded_distance(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("abé") for _ in range(rng.randint(0, 12))) for _ in range(150)]
    pairs = [(a, edited(a, rng, rng.randint(0, 4))) for a in texts] + list(zip(texts, texts[1:]))
    df = spark.createDataFrame(pairs, "a string, b string")
    for limit in (1, 2, 3):
        for r in df.withColumn("d", edit_distance(F.col("a"), F.col("b"), limit)).collect():
            true = distance(r.a, r.b)
            assert r.d == true if true <= limit else r.d > limit, (r, true)


def test_all_near_lines_are_found(spark):
    rng = random.Random(4)
    lines = set()
    for _ in range(40):
        base = "".join(rng.choice("ab cdé") for _ in range(rng.randint(20, 45)))
        lines |= {edited(base, rng, rng.randint(0, 2)) for _ in range(6)}
    lines = sorted(x for x in lines if len(x) >= 20)
    rows = long_lines(spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id long, text string")).cache()
    names = {r.line_id: r.line for r in rows.collect()}
    found = {frozenset((names[r.a], names[r.b])) for r in near_lines(rows).collect()}
    expected = {frozenset((a, b)) for i, a in enumerate(lines) for b in lines[:i] if distance(a, b) == 1}
    assert found == expected and expected


def groups(links):
    top = {}
    def root(x):
        while top.setdefault(x, x) != x:
            x = top[x]
        return x
    for a, b in links:
        top[root(a)] = root(b)
    return {frozenset(y for y in top if root(y) == root(x)) for x in top}


def test_long_lists_are_connected(spark):
    """Many lines of one template, also with long open parts, link without all their pairs."""
    rng = random.Random(7)
    lines = {f"Order {rng.randrange(1000):03d} was shipped to the customer on Monday" for _ in range(400)} | {"Order 12 was shipped to the customer on Monday"}
    lines |= {"start " + "".join(rng.choice("ab") if i in (40, 43, 47, 90, 95, 99, 101) else "-" for i in range(400)) + " end" for _ in range(120)}
    lines = sorted(lines)
    rows = long_lines(spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id long, text string")).cache()
    names = {r.line_id: r.line for r in rows.collect()}
    found = [(names[r.a], names[r.b]) for r in near_lines(rows).collect()]
    assert all(distance(a, b) == 1 for a, b in found)
    close = [(a, b) for i, a in enumerate(lines) for b in lines[:i] if abs(len(a) - len(b)) <= 1 and (sum(x != y for x, y in zip(a, b)) == 1 if len(a) == len(b) else distance(a, b) == 1)]
    assert groups(found) == groups(close)


def test_large_template(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("Order "), F.lpad(F.col("id").cast("string"), 6, "0"), F.lit(" was shipped to the customer")).alias("text"))
    assert drop_repeated_lines(docs).where("n_dropped = 0").count() == 1


def test_first_occurrence_stays(spark):
    line = "A line that many documents share, word for word."
    rows = [(3, f"{line}\nown text of the third document\nshort", 70), (1, f"short\n{line}\n{line}", 90), (2, line[:-1], 47), (None, line, 48),
            (5, None, None), (6, "", 0), (7, "short\nshort", 11), (8, "x" * 200_000, 200_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_chars long, line string")
    out = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert {i: (r.text, r.n_chars, r.n_dropped) for i, r in out.items() if i != 8} == {
        3: ("own text of the third document\nshort", 36, 1), 1: (f"short\n{line}", 54, 1), 2: ("", 0, 1), None: ("", 0, 1),
        5: (None, None, 0), 6: ("", 0, 0), 7: ("short\nshort", 11, 0),
    }
    assert drop_repeated_lines(docs.limit(0)).count() == 0
