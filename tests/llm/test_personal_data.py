"""Strict spans against a plain reading of the patterns."""

from __future__ import annotations

import hashlib
import re

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from tablesmith.llm.personal_data import describe_spans, document_personal_data, matches, selected


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def strict_spans(text):
    n = lambda m: len(re.sub("[^0-9]", "", m[0]))
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= n(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= n(m) <= 15),
    }
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in kinds.items() for m in re.finditer(p, text or "") if ok(m)]


def check(rows, texts):
    for r in rows:
        expected = strict_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), (r, expected)
        assert set(expected) <= set(r.spans.split(","))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in expected) for k in ("email", "ip", "card", "phone")]


# Made-up addresses and numbers.
TEXTS = {
    1: "a.b@c.de_x@y.zz mail@host a@b.c.d@e.f 😀 +1 (555) 010-9999 end",
    2: "1.2.3.4.5.6.7.8 256.1.1.1 000255.1.1.1 10.0.0.255",
    3: "4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 12 3",
    4: "+1 2 3 +12345678 +123456789 +1234567890123456 +49(30)12 34-5 .",
    5: None, 6: "", 7: "plain words", 8: "9" * 5000 + " x@" + "y" * 5000, 9: "1 " * 3000 + "z@z.z",
}


def test_odd_texts(spark):
    docs = spark.createDataFrame([*((i, t, "x") for i, t in TEXTS.items()), (1, TEXTS[1], "x")], "doc_id long, text string, kind string")
    rows = describe_spans(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    check(rows, TEXTS)
    assert describe_spans(docs.limit(0)).count() == 0


def test_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_personal_data(spark, sf001).collect()
    assert len(rows) == len(texts)
    check(rows, texts)


def test_candidates_end_before_any_character(spark):
    # Made-up numbers.
    number = "555 010 4567"
    texts = {i: f"call {number}{end}" for i, end in enumerate(("", " today", ". Bye", ") or", ", 5th", " 5th", " - no", "\nnext"))}
    texts |= {100: "call (555) 010-4567.", 101: "is 555-010-4567. Or", 102: "in 2019 or 12 3", 103: "555 010 4567x", 104: "1 " * 5000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.kind, r.match) for r in matches(docs).where("kind in ('wide', 'narrow')").collect()}
    assert {(i, "wide", number) for i in range(8)} <= found
    assert {f[1:] for f in found if f[0] == 100} == {("wide", "(555) 010-4567"), ("narrow", "010-4567")}
    assert {f[1:] for f in found if f[0] == 101} == {("wide", "555-010-4567"), ("narrow", "555-010-4567")}
    assert {f[1:] for f in found if f[0] >= 102} == {("wide", "555 010"), ("wide", ("1 " * 5000).strip())}


def test_numbers_without_strict_match_are_found(spark):
    # Made-up numbers: most phone numbers lack the "+" that the strict pattern needs.
    strict = [f"please call +1 (555) 010-{i:04} now" for i in range(120)]
    missed = [f"please call {n} now" for i in range(150) for n in (f"(555) 010-{i:04}", f"1 (555) 011-{i:04}")]
    harmless = [x.format(i % 28 + 1, i) for i in range(80) for x in ("it was 2021-03-{0:02} then", "costs $ 1{1:03}.50 now", "at {0:02}/11/2020 12:30 or", "card 4111 1111 1112 9{1:03} or")]
    harmless = [t for t in harmless if not strict_spans(t)]
    texts = dict(enumerate(strict + missed + harmless))
    rows = describe_spans(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    spans = {r.doc_id: r.spans for r in rows}
    first, last = len(strict), len(strict) + len(missed)
    found = [i for i in range(first, last) if spans[i].startswith("phone:12:") and spans[i].endswith(f":{len(texts[i]) - 4}")]
    assert len(found) >= 0.95 * len(missed)
    assert not any(spans[i] for i in range(last, len(texts)))


def test_trees_learn_from_all_decided_candidates(spark, monkeypatch):
    learnt = []
    monkeypatch.setattr(GBTClassifier, "_fit", lambda self, rows, fit=GBTClassifier._fit: learnt.append(rows.count()) or fit(self, rows))
    # Made-up numbers: phone numbers, amounts and undecided ones that look like the former.
    kind = F.col("id") % 3
    match = F.when(kind == 1, F.format_string("%d.50", F.col("id") + 1000)).otherwise(F.format_string("(555) 010-%05d", "id"))
    candidates = spark.range(36_000).select(
        F.xxhash64("id").alias("text_key"), F.lit(5).alias("start"), F.lit(20).alias("end"), match.alias("match"), F.lit("call ").alias("before"), F.lit(" ").alias("after"),
        F.when(kind == 0, 1.0).when(kind == 1, 0.0).alias("decided"),
    )
    assert selected(candidates).count() == 12_000
    held = candidates.where("decided is not null").where(F.pmod(F.xxhash64("text_key"), F.lit(4)) == 0).count()
    assert learnt == [24_000 - held]
