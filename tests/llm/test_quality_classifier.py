"""Quality verdicts on labels that the classifier did not see."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablesmith.llm.quality_classifier import co_train, keep_good, score_documents


def test_unseen_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    model = co_train(docs, labels.where(~unseen))
    rows = score_documents(docs, model, ["doc_id"]).join(labels.where(unseen), "doc_id").collect()
    good = [r.is_good for r in rows if r.quality == 1 and r.toxic == 0]
    bad = [r.is_good for r in rows if r.toxic == 1]
    assert sum(good) / len(good) > 0.97 and sum(bad) / len(bad) < 0.2


def test_odd_rows(spark):
    # Made-up texts; half of them are junk.
    rows = [(i, "plain words here" if i % 2 else "junk%%% words%%%", "en", None, 16, "x") for i in range(60)]
    rows += [(None, None, None, None, None, None), (7, "", "en", "s", 0, "x"), (1, "plain words here", "en", None, 16, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, good string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(50)] + [(3, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {51, 53, 55, 57, 59}
    assert not {r.doc_id for r in kept.collect()} & {50, 52, 54, 56, 58}
    assert keep_good(docs, labels.limit(0)).count() == len(rows)
    assert keep_good(docs.limit(0), labels).count() == 0
