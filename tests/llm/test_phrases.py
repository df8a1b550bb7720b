"""Collocations against plain counting over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tablesmith.llm.phrases import collocations, frequent_phrases


def plain_counts(docs):
    counts = Counter()
    for _, text, lang in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", ()] += len(words)
            for k in (1, 2, 3):
                counts.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    return counts


def expected(docs, least, best):
    f = plain_counts(docs)
    rows = {}
    candidates = {p: n for p, n in f.items() if len(p[1]) >= 2 and n >= least}
    for (lang, p), a in candidates.items():
        inside = [n for (other, q), n in candidates.items() if other == lang and len(q) > len(p) and p in (q[:2], q[1:])]
        if any(100 * n >= 50 * a for n in inside):
            continue
        score, _, left, right = min((1_000_000 * a * a // (f[lang, p[:k]] * f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p)))
        rows.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    out = []
    for lang, found in rows.items():
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, f[lang, ()], -score))
    return sorted(out)


def made_up_documents():
    rng = random.Random(5)
    vocabulary = [w for i in range(60) for w in [f"w{i}"] * (120 // (i + 1))] + ["É", "Ünder", "x y", "Straße"]
    docs = []
    for i in range(400):
        words = [rng.choice(["New York City", "in spite of", "the"]) if rng.random() < 0.15 else rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        text = "".join(w + rng.choice([" ", " ", " ", "\t", ". ", "\n", "  ", ","]) for w in words)
        docs.append((i, text, rng.choice(["en", "en", "de", None])))
    return docs + docs[:9] + [(None, None, "en"), (1000, "", None), (1001, "again and " * 30_000, "en"), (1002, "again and", "fr")]


@pytest.mark.parametrize("best", [2000, 25])
def test_collocations(spark, best):
    docs = made_up_documents()
    frame = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, lang string, phrase string, n int").repartition(6)
    assert sorted(map(tuple, collocations(frame, best=best).collect())) == expected(docs, 10, best)


def test_sample_without_proposals_misses_nothing(spark):
    docs = made_up_documents()
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    found = {(r.lang, tuple(r.phrase.split(" "))): r.n for r in frequent_phrases(frame, 10, sample_share=10**9).where("words > 0").collect()}
    assert found == {p: n for p, n in plain_counts(docs).items() if p[1] and n >= 10}


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
