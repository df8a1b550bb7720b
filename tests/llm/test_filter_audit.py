"""The filter audit against a run of every order over made-up texts."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from tablesmith.llm.filter_audit import audit_filters, with_prefix
from tablesmith.llm.text_trie import TextTrie


def test_trie():
    rng = random.Random(3)
    texts = {bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 90))) for _ in range(600)}
    texts |= {t[: rng.randint(0, len(t))] + b"x" * rng.randint(0, 40) for t in texts} | {b"", b"a" * 100_000, b"a" * 99_999 + b"b"}
    trie = TextTrie()
    for _ in range(2):
        for t in texts:
            record = trie.record(t)
            if not record:
                record.append(t)
            assert record == [t]
    assert sorted(r[0] for r in trie.records()) == sorted(texts)


def fails(text, ident, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": any((t or "") == text and i is not None and (ident is None or i < ident) for i, t, *_ in docs),
    }


def expected(docs, labels):
    good, toxic = ({d for d, *v in labels if v[k] == 1} for k in (0, 1))
    judged = [(lang or "", i, fails(text or "", i, docs)) for i, text, lang, *_ in docs]
    out = defaultdict(lambda: [0] * 7)
    for part, i, f in judged:
        for order in permutations("ABCDE"):
            gone = False
            for step, x in enumerate(order, 1):
                row = out[part, "".join(order), step]
                removed = f[x] and not gone
                row[0] += not gone and not f[x]
                row[1] += removed
                row[2] += f[x] and gone
                row[3] += f[x] and sum(f.values()) == 1
                row[4] += removed and i in good
                row[5] += removed and i in toxic
                gone = gone or f[x]
    shapley = defaultdict(int)
    for (part, order, step), row in out.items():
        shapley[part, order[step - 1]] += row[1]
    for (part, order, step), row in out.items():
        row[6] = shapley[part, order[step - 1]]
    return {k: tuple(v) for k, v in out.items()}


def made_up_documents():
    rng = random.Random(8)
    texts = [None, "", "short", "SHORT # one", "é" * 50, "x " * 300, " ".join(f"w{i}" for i in range(120)), " ".join(f"W{i} É" for i in range(120))]
    texts += [" ".join(rng.choice(["w%d", "W%d", "|%d"]) % rng.randint(0, 400) for _ in range(rng.randint(80, 200))) for _ in range(12)]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "clash", i) for i in rng.sample(range(1000), 150)]
    docs += docs[:4] + [(None, texts[6], "en", "clash", 0), (None, None, None, None, None), (3000, "y" * 300_000, "long", "", 0)]
    labels = [(d[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for d in docs[:100]]
    return docs, labels


def run(spark, docs, labels):
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, part string, n int").repartition(5)
    rows = audit_filters(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_audit(spark):
    docs, labels = made_up_documents()
    assert run(spark, docs, labels) == expected(docs, labels)
    assert run(spark, [], []) == {}


def test_prefix_grows_where_texts_crowd(spark):
    texts = ["shared beginning " * 10 + str(i) for i in range(200)] + [f"{i} other" for i in range(50)] + ["tiny"] * 3000
    rows = with_prefix(spark.createDataFrame([(t,) for t in texts], "text string"), most=5000).collect()
    crowd = {r.prefix for r in rows if r.text.startswith("shared")}
    assert len(rows) == len(texts) and len(crowd) == 200
    assert {r.prefix for r in rows if "other" in r.text} == {f"{i} other"[:8] for i in range(50)}


def test_copies_meet_from_all_partitions(spark):
    docs = [(i, f"{i % 3} copies", "en", "", 0) for i in range(500)]
    assert run(spark, docs, []) == expected(docs, [])
