"""Churn-model jobs over labelled scoring samples: features, splits, training, scoring."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.dedup import distinct_events
from tablesmith.operators.features import (
    classifier_pipeline,
    feature_stages,
    hash_split,
    positive_probability,
    rank_sum_auc,
    stratified_split,
    time_split,
)
from tablesmith.operators.quality import fill_with_mean
from tablesmith.operators.reshape import unpivot_columns
from tablesmith.operators.sequence import neighbours, running_values
from tablesmith.session import new_work_dir, store
from tablesmith.sources.tables import load
from tablesmith.sources.writers import write_table

SEED = 42
NUMERIC = ["feature1", "feature2"]
REG_PARAMS = [0.01, 0.1, 1.0]
ELASTIC_NET = [0.0, 0.5, 1.0]
TIME_CUTOFF = "2025-03-01T00:00:00Z"


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Samples usable as model input: category and feature2 present."""
    return load(spark, root, "scoring_samples").where(F.col("category").isNotNull() & F.col("feature2").isNotNull())


def labelled(spark: SparkSession, root: str) -> DataFrame:
    return model_rows(spark, root).where(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))


def sample_features_long(spark: SparkSession, root: str) -> DataFrame:
    """Two rows per sample, one per numeric feature, NULL values kept."""
    samples = load(spark, root, "scoring_samples")
    return unpivot_columns(samples, ["sample_id"], NUMERIC, "feature", "value")


SAMPLE_FEATURES_LONG_SQL = """
SELECT sample_id, 'feature1' AS feature, feature1 AS value FROM scoring_samples
UNION ALL SELECT sample_id, 'feature2', feature2 FROM scoring_samples
"""


def sample_random_split(spark: SparkSession, root: str) -> DataFrame:
    """Labelled samples split 80/20 into train and test by a seeded key hash."""
    rows = load(spark, root, "scoring_samples").where(F.col("label").isNotNull())
    return hash_split(rows, "sample_id", {"train": 0.8, "test": 0.2}, SEED).select("sample_id", "split")


def sample_stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """80% of each label class for training (by key hash), the rest for testing."""
    rows = load(spark, root, "scoring_samples").where(F.col("label").isNotNull())
    return stratified_split(rows, "sample_id", "label", {0: 0.8, 1: 0.8}, SEED).select("sample_id", "label", "split")


def sample_time_split(spark: SparkSession, root: str) -> DataFrame:
    """Train before 2025-03-01, test from it on."""
    return time_split(load(spark, root, "scoring_samples"), "observed_at", TIME_CUTOFF).select("sample_id", "split")


SAMPLE_TIME_SPLIT_SQL = """
SELECT sample_id, CASE WHEN observed_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 'train' ELSE 'test' END AS split
FROM scoring_samples WHERE observed_at IS NOT NULL
"""


def sample_fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """feature2 NULLs filled with the column mean; category NULLs with 'unknown'."""
    samples = load(spark, root, "scoring_samples")
    return fill_with_mean(samples, "feature2").fillna({"category": "unknown"})


SAMPLE_FILL_MISSING_SQL = """
SELECT sample_id, member_id, coalesce(category, 'unknown') AS category, feature1,
  coalesce(feature2, (SELECT avg(feature2) FROM scoring_samples)) AS feature2, observed_at, label
FROM scoring_samples
"""


def churn_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Category index, assembled features and scaled features per sample, as arrays."""
    rows = model_rows(spark, root)
    model = Pipeline(stages=feature_stages("category", NUMERIC)).fit(rows)
    out = model.transform(rows)
    return out.select(
        "sample_id", "category_index",
        vector_to_array("features").alias("features"), vector_to_array("scaled").alias("scaled"),
    )


def train_test(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    rows = hash_split(labelled(spark, root), "sample_id", {"train": 0.8, "test": 0.2}, SEED)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def fit_churn_model(spark: SparkSession, root: str) -> tuple[PipelineModel, DataFrame]:
    train, test = train_test(spark, root)
    return classifier_pipeline("category", NUMERIC, "label", model_rows(spark, root), max_iter=10).fit(train), test


def churn_model_train(spark: SparkSession, root: str) -> DataFrame:
    """Fit the feature-and-classifier pipeline on the training split; score the test rows."""
    model, test = fit_churn_model(spark, root)
    scored = model.transform(test)
    return scored.select(
        "sample_id", F.col("label").cast("int").alias("label"),
        positive_probability().alias("probability"), F.col("prediction"),
    )


def churn_score_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact rank-sum ROC AUC of feature1 as a score against the label."""
    return rank_sum_auc(load(spark, root, "scoring_samples"), "feature1", "label")


CHURN_SCORE_AUC_SQL = """
WITH s AS (SELECT feature1 AS score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM scoring_samples WHERE label IS NOT NULL AND feature1 IS NOT NULL GROUP BY 1),
c AS (SELECT pos, neg, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM s),
t AS (SELECT sum(pos) AS p, sum(neg) AS n, sum(pos * (coalesce(below, 0) + 0.5 * neg)) AS wins FROM c)
SELECT CAST(coalesce(p, 0) AS BIGINT) AS positives, CAST(coalesce(n, 0) AS BIGINT) AS negatives,
  CASE WHEN p > 0 AND n > 0 THEN CAST(wins AS DOUBLE) / (p * n) END AS auc FROM t
"""


def _grid(lr):
    return ParamGridBuilder().addGrid(lr.regParam, REG_PARAMS).addGrid(lr.elasticNetParam, ELASTIC_NET).build()


GRID_SCHEMA = "reg_param double, elastic_net double, {metric} double"


def churn_cross_validate(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated ROC area per grid point; the best point is refitted and stored."""
    pipeline = classifier_pipeline("category", NUMERIC, "label", model_rows(spark, root))
    lr = pipeline.getStages()[-1]
    grid = _grid(lr)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds,
                        seed=SEED)
    model = cv.fit(labelled(spark, root))
    model.bestModel.write().overwrite().save(f"{new_work_dir(spark, 'churn-cv')}/best_model")
    rows = [(pm[lr.regParam], pm[lr.elasticNetParam], float(m)) for pm, m in zip(grid, model.avgMetrics)]
    return spark.createDataFrame(rows, GRID_SCHEMA.format(metric="mean_auc"))


def churn_holdout_tune(spark: SparkSession, root: str) -> DataFrame:
    """ROC area per grid point on one 75/25 train-validation split."""
    pipeline = classifier_pipeline("category", NUMERIC, "label", model_rows(spark, root))
    lr = pipeline.getStages()[-1]
    grid = _grid(lr)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    tvs = TrainValidationSplit(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, trainRatio=0.75,
                               seed=SEED)
    model = tvs.fit(labelled(spark, root))
    rows = [(pm[lr.regParam], pm[lr.elasticNetParam], float(m)) for pm, m in zip(grid, model.validationMetrics)]
    return spark.createDataFrame(rows, GRID_SCHEMA.format(metric="validation_auc"))


SCORE_SCHEMA = "sample_id bigint, probability double, prediction double, observed_date date"


def score_and_store(spark: SparkSession, model_path: str, rows: DataFrame, target: str) -> DataFrame:
    """Load a stored model, score rows and write predictions partitioned by observation date."""
    model = PipelineModel.load(model_path)
    scored = model.transform(rows).select(
        "sample_id", positive_probability().alias("probability"), "prediction",
        F.to_date("observed_at").alias("observed_date"),
    )
    write_table(scored, target, partition_by=["observed_date"])
    return spark.read.schema(SCORE_SCHEMA).parquet(target).select("sample_id", "observed_date", "probability", "prediction")


def churn_batch_score(spark: SparkSession, root: str) -> DataFrame:
    """Score unlabelled samples with the churn model after a save and reload."""
    run_dir = new_work_dir(spark, "churn-score")
    model, _ = fit_churn_model(spark, root)
    model.write().overwrite().save(f"{run_dir}/model")
    rows = model_rows(spark, root).where(F.col("label").isNull())
    return score_and_store(spark, f"{run_dir}/model", rows, f"{run_dir}/predictions")


def member_timeline(purchases: DataFrame, activity: DataFrame) -> DataFrame:
    """Every change in what is known of a member: ``member_id, at`` and the changes of four features.

    A purchase version counts from its ``updated_at`` until the next version
    replaces it, possibly under another member.  An event counts once it has
    both happened and arrived; it leaves the last seven days a microsecond
    after they have passed.
    """
    order = [F.col(c).asc_nulls_first() for c in ("updated_at", "status", "member_id", "purchased_at", "unit_price", "quantity")]
    versions = neighbours(
        purchases.select("purchase_id", "updated_at", "status", "member_id", "purchased_at", "unit_price", "quantity"),
        ["purchase_id"], order, F.unix_micros("updated_at"), "updated_at", next_out="until",
    ).where("status != 'cancelled' and member_id is not null and (until is null or until > updated_at)")
    amount = F.coalesce(F.col("unit_price") * F.col("quantity"), F.lit(0)).cast("decimal(31,2)")
    no_events = (F.lit(0).cast("long").alias("events_7d"), F.lit(None).cast("timestamp").alias("last_event"))
    begun = versions.select("member_id", F.col("updated_at").alias("at"), F.lit(1).cast("long").alias("purchases"), amount.alias("spend"), *no_events)
    ended = versions.where("until is not null").select("member_id", F.col("until").alias("at"), F.lit(-1).cast("long"), (-amount).cast("decimal(31,2)"), *no_events)

    events = distinct_events(activity).where("user_id is not null").select(F.col("user_id").alias("member_id"), "event_time", F.greatest("event_time", "ingest_time").alias("at"))
    leaves = F.expr("event_time + interval 7 days + interval 1 microsecond")
    no_purchases = (F.lit(0).cast("long"), F.lit(0).cast("decimal(31,2)"))
    recent = F.when(F.col("at") < leaves, 1).otherwise(0).cast("long")
    happened = events.select("member_id", "at", *no_purchases, recent, "event_time")
    passed = events.where(F.col("at") < leaves).select("member_id", leaves, *no_purchases, F.lit(-1).cast("long"), F.lit(None).cast("timestamp"))
    return begun.unionAll(ended).unionAll(happened).unionAll(passed)


def features_at(samples: DataFrame, timeline: DataFrame) -> DataFrame:
    """Samples with the features of their member as known at ``observed_at``.

    Samples take their place among the changes of their member and read the
    running totals there, so no sample is joined to a member's whole history.
    """
    given = ["sample_id", "member_id", "observed_at", "label"]
    marks = samples.select("member_id", F.col("observed_at").alias("at"), F.struct(*given).alias("sample"))
    rows = timeline.withColumn("sample", F.lit(None).cast(marks.schema["sample"].dataType)).unionByName(marks, allowMissingColumns=True)
    # A change at the very moment of observation is known.
    order = ["at", F.col("sample").isNotNull(), "sample.sample_id"]
    known = running_values(rows, ["member_id"], order, F.unix_micros("at"), sums=["purchases", "spend", "events_7d"], maxima=["last_event"])
    none = F.lit(0)
    return known.where("sample is not null").select(
        *(F.col(f"sample.{c}").alias(c) for c in given), F.coalesce("purchases", none).alias("purchases"),
        F.coalesce("spend", none).cast("decimal(31,2)").alias("spend"), F.coalesce("events_7d", none).alias("events_7d"), "last_event",
    )


def sample_point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Training samples with only what was known of their member when they were observed."""
    timeline = member_timeline(load(spark, root, "purchases"), load(spark, root, "activity"))
    return features_at(load(spark, root, "scoring_samples"), store(timeline, "member-timeline"))


SAMPLE_POINT_IN_TIME_FEATURES_SQL = """
WITH o AS (SELECT DISTINCT member_id, purchase_id FROM purchases WHERE member_id IS NOT NULL),
v AS (SELECT s.sample_id, s.member_id AS wanted, p.* FROM scoring_samples s JOIN o ON o.member_id = s.member_id
  JOIN purchases p ON p.purchase_id = o.purchase_id AND p.updated_at <= s.observed_at
  QUALIFY row_number() OVER (PARTITION BY s.sample_id, p.purchase_id ORDER BY p.updated_at DESC, p.status DESC, p.member_id DESC NULLS LAST,
    p.purchased_at DESC NULLS LAST, p.unit_price DESC NULLS LAST, p.quantity DESC NULLS LAST) = 1),
b AS (SELECT sample_id, count(*) AS purchases, sum(unit_price * quantity) AS spend FROM v WHERE member_id = wanted AND status <> 'cancelled' GROUP BY sample_id),
e AS (SELECT s.sample_id, count(DISTINCT event_id) FILTER (WHERE event_time >= observed_at - INTERVAL 7 DAY) AS events_7d, max(event_time) AS last_event
  FROM scoring_samples s JOIN activity a ON a.user_id = s.member_id AND ingest_time <= observed_at AND event_time <= observed_at GROUP BY s.sample_id)
SELECT sample_id, member_id, observed_at, label, coalesce(purchases, 0) AS purchases, CAST(coalesce(spend, 0) AS DECIMAL(31,2)) AS spend,
  coalesce(events_7d, 0) AS events_7d, last_event
FROM scoring_samples LEFT JOIN b USING (sample_id) LEFT JOIN e USING (sample_id)
"""
