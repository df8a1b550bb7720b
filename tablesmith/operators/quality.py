"""Data-quality reports, gates, outlier flags and dead-letter splits.

Every report is a DataFrame computed in a single aggregation pass, so it can
be stored and checked like any other table; only a bounded summary row ever
reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.operators.sequence import exact_percentiles


class QualityGateError(ValueError):
    """Raised when a gated load fails one of its checks."""

    def __init__(self, check: str, failed_rows: int):
        super().__init__(f"quality gate failed at check '{check}' ({failed_rows} failing rows)")
        self.check = check
        self.failed_rows = failed_rows


def rule_report(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Per rule: total rows, rows where it is false, rows where it is NULL.

    ``valid_percentage`` = (total - invalid) / total * 100, so rows where the
    rule is unknown count as valid; NULL on an empty table.  All rules are
    counted in one aggregation.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, (_, cond) in enumerate(rules):
        aggs.append(F.count_if(~cond).alias(f"_bad{i}"))
        aggs.append(F.count_if(cond.isNull()).alias(f"_unk{i}"))
    summary = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                F.col(f"_bad{i}").alias("invalid_count"),
                F.col(f"_unk{i}").alias("unknown_count"),
            )
            for i, (name, _) in enumerate(rules)
        ]
    )
    out = summary.select(F.col("_total").alias("total"), F.inline(entries))
    valid = F.when(
        F.col("total") > 0, (F.col("total") - F.col("invalid_count")) / F.col("total") * 100.0
    )
    return out.select("rule", "total", "invalid_count", "unknown_count", valid.cast("double").alias("valid_percentage"))


def gate_report(
    df: DataFrame,
    required_columns: Sequence[str],
    id_columns: Sequence[str],
    non_negative: Sequence[str],
) -> DataFrame:
    """Checks of a load gate, in order, with failing row counts.

    1 ``non_empty``; 2 ``required_columns`` (how many are absent); 3
    ``null_ids`` (rows with a NULL in any id column); 4 ``negative_values``
    (rows with any chosen column below zero; NULL is not negative).  Checks
    on absent columns are skipped and count zero, as the schema check
    already fails.  One aggregation computes all row counts.
    """
    present = set(df.columns)
    missing = [c for c in required_columns if c not in present]
    ids = [c for c in id_columns if c in present]
    nonneg = [c for c in non_negative if c in present]
    null_cond = F.lit(False)
    for c in ids:
        null_cond = null_cond | F.col(c).isNull()
    neg_cond = F.lit(False)
    for c in nonneg:
        neg_cond = neg_cond | F.coalesce(F.col(c) < 0, F.lit(False))
    summary = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(null_cond).alias("_null_ids"),
        F.count_if(neg_cond).alias("_negative"),
    )
    checks = F.array(
        F.struct(F.lit("non_empty").alias("check"), F.lit(1).alias("position"),
                 F.when(F.col("_rows") == 0, 1).otherwise(0).cast("long").alias("failed_rows")),
        F.struct(F.lit("required_columns").alias("check"), F.lit(2).alias("position"),
                 F.lit(len(missing)).cast("long").alias("failed_rows")),
        F.struct(F.lit("null_ids").alias("check"), F.lit(3).alias("position"), F.col("_null_ids").alias("failed_rows")),
        F.struct(F.lit("negative_values").alias("check"), F.lit(4).alias("position"), F.col("_negative").alias("failed_rows")),
    )
    out = summary.select(F.inline(checks))
    return out.withColumn("passed", F.col("failed_rows") == 0)


def enforce_gate(report_rows: Sequence) -> None:
    """Raise ``QualityGateError`` naming the first failed check, if any."""
    for row in sorted(report_rows, key=lambda r: r["position"]):
        if not row["passed"]:
            raise QualityGateError(row["check"], row["failed_rows"])


def profile(df: DataFrame, approximate: bool = False) -> DataFrame:
    """Per column: non-NULL count, NULL count and share, distinct count, cardinality.

    One aggregation for all columns.  Exact distinct counts of many columns
    in one pass multiply the rows shuffled; ``approximate=True`` switches to
    HyperLogLog sketches for wide tables.
    """
    distinct = F.approx_count_distinct if approximate else F.count_distinct
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(c)).alias(f"_c{i}"))
        aggs.append(distinct(F.col(c)).alias(f"_d{i}"))
    summary = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("count"), F.col(f"_d{i}").cast("long").alias("distinct_count"))
            for i, c in enumerate(df.columns)
        ]
    )
    out = summary.select(F.col("_rows"), F.inline(entries))
    rows = F.col("_rows")
    return out.select(
        "column_name",
        "count",
        (rows - F.col("count")).alias("null_count"),
        F.when(rows > 0, (rows - F.col("count")) / rows * 100.0).cast("double").alias("null_percentage"),
        "distinct_count",
        F.when(rows > 0, F.col("distinct_count") / rows).cast("double").alias("cardinality"),
    )


def schema_findings(actual: T.StructType, expected: T.StructType) -> list[tuple[str, str, str | None, str | None]]:
    """Missing, extra and mistyped columns; order and nullability ignored."""
    have = {f.name: f.dataType.simpleString() for f in actual.fields}
    want = {f.name: f.dataType.simpleString() for f in expected.fields}
    findings = []
    for name, typ in want.items():
        if name not in have:
            findings.append((name, "missing", typ, None))
        elif have[name] != typ:
            findings.append((name, "type", typ, have[name]))
    for name, typ in have.items():
        if name not in want:
            findings.append((name, "extra", None, typ))
    return findings


def flag_outliers_iqr(df: DataFrame, column: str, k: float = 1.5, out: str | None = None) -> DataFrame:
    """Flag values strictly outside ``Q1 - k IQR`` and ``Q3 + k IQR``.

    Quartiles are exact (linear interpolation), found without gathering the
    column into one task; NULL values are not outliers.  The one-row
    quartile table is broadcast.
    """
    out = out or f"{column}_is_outlier"
    q = exact_percentiles(df, [], column, [0.25, 0.75], p_out="_p", out="_q")
    bounds = q.agg(
        F.max(F.when(F.col("_p") == 0.25, F.col("_q"))).alias("_q1"),
        F.max(F.when(F.col("_p") == 0.75, F.col("_q"))).alias("_q3"),
    )
    joined = df.crossJoin(F.broadcast(bounds))
    iqr = F.col("_q3") - F.col("_q1")
    flag = (F.col(column) < F.col("_q1") - k * iqr) | (F.col(column) > F.col("_q3") + k * iqr)
    return joined.withColumn(out, F.coalesce(flag, F.lit(False))).drop("_q1", "_q3")


def score_outliers_z(df: DataFrame, column: str, threshold: float = 3.0) -> DataFrame:
    """Absolute z-score against the sample deviation and a flag above ``threshold``.

    NULL score and flag when the value is NULL or the deviation is zero or
    undefined.  Mean and deviation come from one broadcast one-row agg.
    """
    stats = df.agg(F.avg(column).alias("_mean"), F.stddev_samp(column).alias("_sd"))
    joined = df.crossJoin(F.broadcast(stats))
    score = F.when(F.col("_sd") != 0, F.abs(F.col(column) - F.col("_mean")) / F.col("_sd"))
    return (
        joined.withColumn(f"{column}_zscore", score)
        .withColumn(f"{column}_is_outlier", F.col(f"{column}_zscore") > threshold)
        .drop("_mean", "_sd")
    )


def fill_with_mean(df: DataFrame, column: str) -> DataFrame:
    """Replace NULLs with the column mean, keeping the column's type.

    An all-NULL column stays NULL.  The one-row mean is broadcast.
    """
    dtype = df.schema[column].dataType
    stats = df.agg(F.avg(column).alias("_fill"))
    joined = df.crossJoin(F.broadcast(stats))
    filled = F.coalesce(F.col(column), F.col("_fill").cast(dtype))
    cols = [filled.alias(c) if c == column else F.col(c) for c in df.columns]
    return joined.select(*cols)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum per numeric column, typed.

    One aggregation, then one row per column (``describe`` itself returns
    text).
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_m{i}"), F.stddev_samp(v).alias(f"_s{i}"),
                 F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
    summary = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("count"), F.col(f"_m{i}").alias("mean"),
                 F.col(f"_s{i}").alias("stddev"), F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
        for i, c in enumerate(columns)
    ])
    return summary.select(F.inline(entries))


def reference_counts(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """One row on the reference ``column`` to ``key``: its rows, NULLs, and rows and values without a parent.

    The child rows are counted for each value before they meet the parents,
    so a value that fills the table is one row in the join.
    """
    values = child.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(key).alias("_parent")).where("_parent is not null").distinct()
    matched = values.join(parents, F.col("_value") == F.col("_parent"), "left")
    orphan = F.col("_value").isNotNull() & F.col("_parent").isNull()
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0)).cast("long")
    return matched.agg(
        total(F.col("_rows")).alias("total_rows"), total(F.when(F.col("_value").isNull(), F.col("_rows"))).alias("null_rows"),
        total(F.when(orphan, F.col("_rows"))).alias("orphan_rows"), F.count_if(orphan).alias("orphan_values"),
    )
