"""Document quality by co-training two views.

One classifier reads the text, the other the page metadata (language, source,
length).  Over several rounds each labels the unlabelled documents it is sure
of and hands them to the other.  Held-out labels then calibrate both and weigh
them against each other; the combined score covers every document.

The models are fitted in the Spark driver on a bounded sample, ``SAMPLE_ROWS``
labelled and as many unlabelled documents, and hold ``MAX_TERMS`` words at
most.  A document is good if its label says quality 1 and toxic 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.columns import any_columns
from tablesmith.llm.text import slices, split_words
from tablesmith.session import store
from tablesmith.sources.tables import load

SAMPLE_ROWS = 10_000
MAX_TERMS = 4_096
#: Least chi-squared statistic of a word that the text classifier uses.
LEAST_CHI2 = 12.0
ROUNDS = 4
#: Calibrated probability at which one view labels a document for the other.
SURE_GOOD, SURE_BAD = 0.97, 0.9
#: Share of the labelled sample that is held out for calibration.
HELD_OUT = 0.25
KEEP_FROM = 0.4
#: Text whose terms a task holds at once; they take many times its size.
TERM_BYTES = 2_000_000

OUTPUT = "text_score double, metadata_score double, quality_score double, is_good boolean"


def text_terms(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms of the texts, and the text and term number of every occurrence.

    The terms are lower-case words without the marks around them, and shapes:
    the marks behind a word, whether it is all upper case, and whether some word
    stands four times in a row.
    """
    words, counts = split_words(text)
    coded = words.dictionary_encode()
    distinct, index, row = coded.dictionary, np.asarray(coded.indices), np.repeat(np.arange(len(counts)), counts)
    bare = pc.utf8_lower(pc.replace_substring_regex(distinct, r"^[^\pL\pN]+|[^\pL\pN]+$", ""))
    marks = pc.binary_join_element_wise("~", pc.replace_substring_regex(distinct, r"^.*[\pL\pN]", ""), "")
    case = pc.if_else(pc.and_(pc.utf8_is_upper(distinct), pc.greater(pc.utf8_length(bare), 3)), "^upper", "^other")
    groups = [x.dictionary_encode() for x in (bare, marks, case)]
    shifts = np.cumsum([0, *(len(g.dictionary) for g in groups)])
    numbers = np.concatenate([np.asarray(g.indices)[index] + s for g, s in zip(groups, shifts)])
    again = (index[1:] == index[:-1]) & (row[1:] == row[:-1])
    runs = np.flatnonzero(again[2:] & again[1:-1] & again[:-2])
    stutters = np.unique(row[runs])
    names = pa.concat_arrays([*(g.dictionary for g in groups), pa.array(["=stutter"])])
    return names, np.concatenate([np.tile(row, 3), stutters]), np.concatenate([numbers, np.full(len(stutters), shifts[-1])])


def metadata_terms(batch: pa.RecordBatch) -> list[list[str]]:
    """Language, source and order of magnitude of the length of every document."""
    return [
        [f"lang={lang}", f"source={source}", f"length={(n or 0).bit_length()}"]
        for lang, source, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "n_chars")))
    ]


@dataclass
class View:
    """A logistic model over the presence of terms."""

    terms: dict[str, float]
    bias: float

    def scores(self, rows: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        return self.bias + np.bincount(rows, weights, n)


def fit_logistic(rows: np.ndarray, columns: np.ndarray, y: np.ndarray, width: int, ridge: float = 0.3, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and bias of ``y`` on 0/1 features given as (row, column) pairs, by accelerated gradient steps.

    Weights stay at 0 or below: a term can speak against a document, but a
    short document is not worse for the good terms that it lacks.
    """
    # The last column is the bias, which every row has.
    rows, columns = np.concatenate([rows, np.arange(len(y))]), np.concatenate([columns, np.full(len(y), width)])
    curve = ridge + 0.25 * np.bincount(columns, np.bincount(rows, minlength=len(y))[rows], width + 1)
    weights = ahead = np.zeros(width + 1)
    for step in range(steps):
        error = y - 1 / (1 + np.exp(-np.clip(np.bincount(rows, ahead[columns], len(y)), -30, 30)))
        new = ahead + (np.bincount(columns, error[rows], width + 1) - ridge * ahead) / curve
        new[:width] = np.minimum(new[:width], 0)
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    weights, bias = weights[:width], float(weights[width])
    return weights, bias


def fit_view(found: list[np.ndarray], y: np.ndarray, chi2: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Chosen feature numbers, their weights and the bias, from the features of every document."""
    rows, values = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64)
    features, columns = np.unique(values, return_inverse=True)
    n, good = np.bincount(columns, minlength=len(features)), np.bincount(columns, y[rows], len(features))
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    left = np.maximum(len(y) - n, 1)
    statistic = (good - n * share) ** 2 / (share * (1 - share)) * (1 / n + 1 / left)
    chosen = np.flatnonzero((statistic >= chi2) & (n > 1))
    chosen = np.sort(chosen[np.argsort(-statistic[chosen], kind="stable")[:MAX_TERMS]])
    place = np.full(len(features), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[columns] >= 0
    weights, bias = fit_logistic(rows[used], place[columns[used]], y, len(chosen))
    return features[chosen], weights, bias


def apply_view(found: list[np.ndarray], model: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    features, weights, bias = model
    if not len(features):
        return np.full(len(found), bias)
    out = []
    for f in found:
        at = np.minimum(np.searchsorted(features, f), len(features) - 1)
        out.append(bias + weights[at][features[at] == f].sum())
    return np.array(out)


def calibrate(scores: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Factors of the scores' columns, and a constant, that turn them into log odds of ``y``."""
    design, target = np.column_stack([scores, np.ones(len(y))]), (y * len(y) + 0.5) / (len(y) + 1)
    factors = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ factors, -30, 30)))
        curve = (design * (p * (1 - p) + 1e-6)[:, None]).T @ design + 1e-2 * np.eye(len(factors))
        factors += np.linalg.solve(curve, design.T @ (target - p) - 1e-2 * factors)
    return factors


def odds(scores: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.column_stack([scores, np.ones(len(scores))]) @ factors, -30, 30)))


@dataclass
class CoTrained:
    """Both views by term, and the factors that calibrate and combine them."""

    text: View
    metadata: View
    text_factors: np.ndarray
    metadata_factors: np.ndarray
    both_factors: np.ndarray


def sample_terms(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """The terms of up to ``rows`` labelled and ``rows`` unlabelled documents, drawn by a hash of their ids."""
    marked = labels.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.min((F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double").alias("good")
    )
    ids = docs.select("doc_id").where("doc_id is not null").join(marked, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "good").distinct()
    drawn = [ids.where(c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for c in ("good is not null", "good is null")]
    picked = store(drawn[0].unionAll(drawn[1]), "quality-sample")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, limit=TERM_BYTES):
                names, row, number = text_terms(piece.column("text"))
                pairs = np.unique(row * len(names) + number) if len(names) else np.zeros(0, np.int64)
                sizes = np.bincount(pairs // max(len(names), 1), minlength=piece.num_rows)
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                words = pa.ListArray.from_arrays(offsets, names.take(pa.array(pairs % max(len(names), 1))))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("good"), words, pa.array(metadata_terms(piece), pa.list_(pa.string()))], ["good", "words", "metadata"]
                )

    known = docs.select("doc_id", "text", "lang", "source", F.col("n_chars").cast("long").alias("n_chars")).join(F.broadcast(picked), "doc_id")
    return known.mapInArrow(terms, "good double, words array<string>, metadata array<string>")


def co_train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, rounds: int = ROUNDS) -> CoTrained:
    """Fit both views and their combination on a bounded sample; without labels every score is 0.5."""
    hashed = sample_terms(docs, labels, rows).select(
        "good", *(F.array_sort(F.transform(c, lambda w: F.xxhash64(w))).alias(c) for c in ("words", "metadata"))
    )
    # Hashes, 8 bytes a term, are all that reaches the Spark driver.
    table = hashed.toArrow()
    good = np.asarray(table["good"].fill_null(np.nan), dtype=float)
    views = [[np.asarray(x.values) for x in table[c]] for c in ("words", "metadata")]
    order = np.lexsort([[int(v[:1].sum()) for v in views[0]], [len(v) for v in views[0]]])
    known = order[~np.isnan(good[order])]
    if len(known) < 8 or len(set(good[known])) < 2:
        return CoTrained(View({}, 0.0), View({}, 0.0), np.zeros(2), np.zeros(2), np.zeros(3))
    held = np.zeros(len(good), bool)
    held[known[:: round(1 / HELD_OUT)]] = True
    labels_for = [np.where(held, np.nan, good) for _ in views]
    limits = (LEAST_CHI2, 0.0)
    for step in range(rounds + 1):
        models, scores, factors = [], [], []
        for found, own, limit in zip(views, labels_for, limits):
            use = np.flatnonzero(~np.isnan(own))
            models.append(fit_view([found[i] for i in use], own[use], limit))
            scores.append(apply_view(found, models[-1]))
            factors.append(calibrate(scores[-1][held][:, None], good[held]))
        if step == rounds:
            break
        for k in (0, 1):
            sure = odds(scores[k][:, None], factors[k])
            other = labels_for[1 - k]
            free = np.isnan(good) & np.isnan(other)
            other[free & (sure >= SURE_GOOD)] = 1
            other[free & (sure <= 1 - SURE_BAD)] = 0
    both = calibrate(np.column_stack([s[held] for s in scores]), good[held])
    return CoTrained(*(View(dict(zip(m[0].tolist(), m[1].tolist())), m[2]) for m in models), *factors, both)


def score_documents(docs: DataFrame, model: CoTrained, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row with both views' probabilities, the combined one and the verdict.

    A NULL text is an empty one; missing metadata is a value of its own.
    """
    import xxhash

    def number(term: str) -> int:
        value = xxhash.xxh64_intdigest(term.encode(), 42)
        return value - 2**64 if value >= 2**63 else value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigh = {}
        for batch in batches:
            for piece in slices(batch, text_column, TERM_BYTES):
                names, row, index = text_terms(piece.column(text_column))
                weights = np.array([model.text.terms.get(number(t), 0.0) for t in names.to_pylist()])
                used = weights[index] != 0 if len(index) else np.zeros(0, bool)
                pairs = np.unique(row[used] * max(len(names), 1) + index[used])
                text = model.text.scores(pairs // max(len(names), 1), weights[pairs % max(len(names), 1)] if len(pairs) else pairs, piece.num_rows)
                meta = []
                for terms in metadata_terms(piece.select(["_lang", "_source", "_n_chars"]).rename_columns(["lang", "source", "n_chars"])):
                    for t in terms:
                        if t not in weigh:
                            weigh[t] = model.metadata.terms.get(number(t), 0.0)
                    meta.append(model.metadata.bias + sum(weigh[t] for t in terms))
                meta = np.array(meta)
                final = odds(np.column_stack([text, meta]), model.both_factors)
                added = [odds(text[:, None], model.text_factors), odds(meta[:, None], model.metadata_factors), final, final >= KEEP_FROM]
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in keep), *map(pa.array, added)], [*keep, *(c.split()[0] for c in OUTPUT.split(", "))])

    # Texts are by far the largest column, so they are sent once.
    text_column = "text" if "text" in keep else "_text"
    texts = [] if "text" in keep else [F.col("text").alias("_text")]
    inputs = docs.select(*keep, *texts, F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("n_chars").cast("long").alias("_n_chars"))
    schema = docs.select(*keep).schema
    for c in OUTPUT.split(", "):
        schema = schema.add(*c.split())
    return inputs.mapInArrow(run, schema)


@any_columns
def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the co-trained classifier accepts, with all their columns."""
    return score_documents(docs, co_train(docs, labels), docs.columns).where("is_good").select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores and verdict for every row of ``documents``, learned from ``labels``."""
    docs = load(spark, root, "documents")
    return score_documents(docs, co_train(docs, load(spark, root, "labels")), ["doc_id"])
