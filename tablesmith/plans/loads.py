"""Purchase load pipelines: gated loads, incremental runs, exports and layouts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.dedup import current_purchases, latest_per_key, purchase_version_order
from tablesmith.operators.history import read_mark, rows_after, store_mark
from tablesmith.operators.joins import bucketed_tables_join, chunked_broadcast_join
from tablesmith.operators.metrics import lineage_table, observed
from tablesmith.operators.steps import StepRegistry, apply_named
from tablesmith.operators.quality import QualityGateError, enforce_gate, gate_report
from tablesmith.plans.purchases import CURRENT_PURCHASES_SQL
from tablesmith.session import new_work_dir, path_exists, store
from tablesmith.sources.tables import PURCHASES_SCHEMA, load
from tablesmith.sources.writers import publish, read_delivery, read_published, read_table, write_table

PURCHASE_COLUMNS = [f.name for f in PURCHASES_SCHEMA.fields]
GATE_REQUIRED = ["purchase_id", "member_id", "unit_price", "quantity"]


def gated_load(spark: SparkSession, purchases: DataFrame, report_path: str, target: str) -> DataFrame:
    """Check a purchase batch, store the report, and write only if every check passed.

    The report is one aggregation over the batch.  On a failed check the
    job raises ``QualityGateError`` naming the first failed check, after
    the report is stored and before anything is written to ``target``.
    """
    report = gate_report(purchases, GATE_REQUIRED, ["purchase_id", "member_id"], ["unit_price", "quantity"])
    rows = report.collect()
    spark.createDataFrame(rows, report.schema).coalesce(1).write.mode("overwrite").parquet(report_path)
    enforce_gate(rows)
    write_table(purchases, target, mode="append")
    return spark.read.parquet(report_path)


def purchase_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The gate report for the purchases table (the load itself stops on a failed check)."""
    run_dir = new_work_dir(spark, "purchase-gate")
    try:
        gated_load(spark, load(spark, root, "purchases"), f"{run_dir}/report", f"{run_dir}/target")
    except QualityGateError:
        pass
    return spark.read.parquet(f"{run_dir}/report").select("check", "position", "failed_rows", "passed")


PURCHASE_QUALITY_GATE_SQL = """
SELECT * FROM (VALUES
  ('non_empty', 1, (SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM purchases)),
  ('required_columns', 2, 0),
  ('null_ids', 3, (SELECT count(*) FILTER (WHERE purchase_id IS NULL OR member_id IS NULL) FROM purchases)),
  ('negative_values', 4, (SELECT count(*) FILTER (WHERE unit_price < 0 OR quantity < 0) FROM purchases))
) t("check", position, failed_rows)
"""
PURCHASE_QUALITY_GATE_SQL = (
    "SELECT \"check\", CAST(position AS INTEGER) AS position, CAST(failed_rows AS BIGINT) AS failed_rows, "
    f"failed_rows = 0 AS passed FROM ({PURCHASE_QUALITY_GATE_SQL})"
)

LOAD_JOB = "purchases"


def incremental_load(spark: SparkSession, source: DataFrame, target: str, marks: str, column: str = "updated_at",
                     upper_bound: dt.datetime | None = None) -> DataFrame:
    """Append source rows newer than the stored mark to ``target``; then advance the mark.

    Without a stored mark every row is loaded.  ``upper_bound`` (inclusive)
    caps a run, for back-fills in steps.  The mark moves only after the
    append succeeded, to the greatest value loaded (unchanged when nothing
    new arrived).  Returns the appended increment.

    A run's folder is named by the mark that it starts from.  If a run ended
    between its append and its mark, the next one finds the folder complete
    and only moves the mark, so no row is appended twice.
    """
    mark = read_mark(spark, marks, LOAD_JOB)
    increment = rows_after(source, column, mark)
    if upper_bound is not None:
        increment = increment.where(F.col(column) <= F.lit(upper_bound))
    run_path = f"{target}/run={f'{mark:%Y%m%dT%H%M%S%f}' if mark else 'first'}"
    if not path_exists(spark, f"{run_path}/_SUCCESS"):
        if increment.isEmpty():
            return increment
        write_table(increment, run_path, mode="errorifexists")
    stored = spark.read.schema(source.schema).parquet(run_path)
    newest = stored.agg(F.max(column)).first()[0]
    if newest is not None:
        store_mark(spark, marks, LOAD_JOB, newest)
    return stored


CUT = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
MARK = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def incremental_purchase_load(spark: SparkSession, root: str) -> DataFrame:
    """Second of two runs: the first loads up to 2025-03-01, this one only newer records."""
    run_dir = new_work_dir(spark, "incremental")
    source = load(spark, root, "purchases")
    incremental_load(spark, source, f"{run_dir}/target", f"{run_dir}/marks", upper_bound=MARK)
    return incremental_load(spark, source, f"{run_dir}/target", f"{run_dir}/marks")


INCREMENTAL_PURCHASE_LOAD_SQL = "SELECT * FROM purchases WHERE updated_at > TIMESTAMPTZ '2025-03-01 00:00:00+00'"


def upsert_run(spark: SparkSession, source: DataFrame, table_root: str, marks: str,
               upper_bound: dt.datetime | None = None) -> DataFrame:
    """Load purchases since the stored mark and upsert them by purchase_id.

    The target keeps the current version of each purchase.  A new target
    version is published, then the mark advances.  A run with nothing new
    publishes nothing and leaves the mark alone.
    """
    mark = read_mark(spark, marks, LOAD_JOB)
    batch = rows_after(source, "updated_at", mark)
    if upper_bound is not None:
        batch = batch.where(F.col("updated_at") <= F.lit(upper_bound))
    newest = batch.agg(F.max("updated_at")).first()[0]
    current = read_published(spark, table_root, PURCHASES_SCHEMA)
    if newest is None:
        return current
    merged = batch if current is None else current.unionByName(batch)
    merged = latest_per_key(merged, ["purchase_id"], purchase_version_order())
    publish(merged.select(*PURCHASE_COLUMNS), table_root)
    store_mark(spark, marks, LOAD_JOB, newest)
    return read_published(spark, table_root, PURCHASES_SCHEMA)


def checkpointed_purchase_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Two upsert runs split at 2025-02-01 (and a third with nothing new); the final target."""
    run_dir = new_work_dir(spark, "upsert")
    source = load(spark, root, "purchases")
    upsert_run(spark, source, f"{run_dir}/target", f"{run_dir}/marks", upper_bound=CUT)
    upsert_run(spark, source, f"{run_dir}/target", f"{run_dir}/marks")
    return upsert_run(spark, source, f"{run_dir}/target", f"{run_dir}/marks")


CHECKPOINTED_PURCHASE_UPSERT_SQL = CURRENT_PURCHASES_SQL

EXPORT_FORMATS = {
    "parquet": {"compression": "snappy"},
    "orc": {"compression": "zlib"},
    "json": {"compression": "gzip"},
    "csv": {"compression": "gzip", "header": "true"},
}


def export_copies(spark: SparkSession, df: DataFrame, root: str, mode: str = "overwrite") -> dict[str, DataFrame]:
    """Write ``df`` in every export format and read each copy back with the declared schema.

    The rows are computed once, before the first copy.
    """
    df = store(df, "export-rows")
    copies = {}
    for fmt, options in EXPORT_FORMATS.items():
        path = f"{root}/{fmt}"
        write_table(df, path, fmt=fmt, mode=mode, options=options)
        read_opts = {"header": "true", "multiLine": "true"} if fmt == "csv" else None
        copies[fmt] = read_table(spark, path, fmt, PURCHASES_SCHEMA, read_opts)
    return copies


def purchase_export_formats(spark: SparkSession, root: str) -> DataFrame:
    """Current purchases exported as Parquet, ORC, JSON lines and CSV; the CSV copy read back."""
    cur = current_purchases(load(spark, root, "purchases"))
    copies = export_copies(spark, cur, new_work_dir(spark, "exports"))
    return copies["csv"]


PURCHASE_EXPORT_FORMATS_SQL = CURRENT_PURCHASES_SQL

#: Former status names and the common ones.
STATUS_NAMES = {"returned": "reversed", "cancelled": "reversed"}


def delivered_purchases(spark: SparkSession, deliveries: dict[str, str], status_names: dict[str, str]) -> DataFrame:
    """One purchase table from sets of files in different formats, with common status values.

    ``deliveries`` names the folder of each format.  A status found in
    ``status_names`` is replaced; all other values stay exactly as delivered.
    """
    sets = [read_delivery(spark, path, fmt, PURCHASES_SCHEMA).withColumn("source_format", F.lit(fmt)) for fmt, path in deliveries.items()]
    rows = reduce(DataFrame.unionByName, sets)
    return rows.replace(status_names, subset=["status"]) if status_names else rows


JOIN_COLUMNS = ["purchase_id", "member_id", "updated_at", "status", "unit_price", "country", "segment"]


def purchase_member_chunked_join(spark: SparkSession, root: str, chunks: int = 4) -> DataFrame:
    """Purchases joined to members broadcast in ``chunks`` hash pieces."""
    purchases = load(spark, root, "purchases").select("purchase_id", "member_id", "updated_at", "status", "unit_price")
    members = load(spark, root, "members").select("member_id", "country", "segment")
    return chunked_broadcast_join(purchases, members, "member_id", "member_id", chunks).select(*JOIN_COLUMNS)


PURCHASE_MEMBER_CHUNKED_JOIN_SQL = """
SELECT p.purchase_id, p.member_id, p.updated_at, p.status, p.unit_price, m.country, m.segment
FROM purchases p JOIN members m ON p.member_id = m.member_id
"""

BUCKETS = 16


def store_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int, sort: bool) -> None:
    """Save ``df`` as a catalog table hashed into ``buckets`` files by ``key``."""
    writer = df.write.mode("overwrite").option("path", path).bucketBy(buckets, key)
    if sort:
        writer = writer.sortBy(key)
    writer.saveAsTable(table)


def purchase_member_bucketed_join(spark: SparkSession, root: str, buckets: int = BUCKETS) -> DataFrame:
    """Purchases and members stored bucketed by member_id, then joined without an exchange."""
    run_dir = new_work_dir(spark, "bucketed")
    suffix = run_dir.rsplit("-", 1)[-1]
    p_table, m_table = f"purchases_by_member_{suffix}", f"members_by_member_{suffix}"
    purchases = load(spark, root, "purchases").select("purchase_id", "member_id", "updated_at", "status", "unit_price")
    members = load(spark, root, "members").select("member_id", "country", "segment")
    store_bucketed(purchases, p_table, f"{run_dir}/purchases", "member_id", buckets, sort=True)
    store_bucketed(members, m_table, f"{run_dir}/members", "member_id", buckets, sort=False)
    joined = bucketed_tables_join(spark.table(p_table), spark.table(m_table), "member_id")
    return joined.select(*JOIN_COLUMNS)


PURCHASE_MEMBER_BUCKETED_JOIN_SQL = PURCHASE_MEMBER_CHUNKED_JOIN_SQL


DAILY_SCHEMA = "purchase_id bigint, member_id bigint, category string, amount decimal(21,2), purchase_date date"


def daily_purchases(kept: DataFrame) -> DataFrame:
    """Purchase rows with normalised category, amount and UTC purchase date."""
    return kept.select(
        "purchase_id", "member_id", F.lower(F.trim("category")).alias("category"),
        (F.col("unit_price") * F.col("quantity")).alias("amount"),
        F.to_date("purchased_at").alias("purchase_date"),
    )


DAILY_STEPS = StepRegistry()
DAILY_STEPS.register("current_version")(current_purchases)
DAILY_STEPS.register("drop_cancelled")(lambda df: df.where(F.col("status") != "cancelled"))
DAILY_STEPS.register("derive_amount_and_date")(daily_purchases)
DAILY_PIPELINE = ["current_version", "drop_cancelled", "derive_amount_and_date"]


def purchase_daily_etl(spark: SparkSession, root: str) -> DataFrame:
    """Current non-cancelled purchases with amount and date, written partitioned by date.

    The job is the named step list ``DAILY_PIPELINE`` applied to the raw
    table: one lazy plan, one write.
    """
    target = f"{new_work_dir(spark, 'purchase-daily')}/purchase_daily"
    out = apply_named(load(spark, root, "purchases"), DAILY_STEPS, DAILY_PIPELINE)
    write_table(out, target, partition_by=["purchase_date"])
    return spark.read.schema(DAILY_SCHEMA).parquet(target).select(
        "purchase_id", "member_id", "category", "amount", "purchase_date"
    )


PURCHASE_DAILY_ETL_SQL = f"""
SELECT purchase_id, member_id, lower(trim(category)) AS category, CAST(unit_price * quantity AS DECIMAL(21,2)) AS amount,
  CAST(purchased_at AT TIME ZONE 'UTC' AS DATE) AS purchase_date
FROM ({CURRENT_PURCHASES_SQL}) WHERE status <> 'cancelled'
"""


def purchase_etl_lineage(spark: SparkSession, root: str) -> DataFrame:
    """READ, TRANSFORM and WRITE lineage records of the daily purchase ETL, from one run."""
    run_dir = new_work_dir(spark, "purchase-lineage")
    read_df, read_obs = observed(load(spark, root, "purchases"), "read")
    cur_df, cur_obs = observed(current_purchases(read_df), "current_version")
    kept_df, kept_obs = observed(cur_df.where(F.col("status") != "cancelled"), "drop_cancelled")
    final_df, write_obs = observed(daily_purchases(kept_df), "write")
    write_table(final_df, f"{run_dir}/purchase_daily", partition_by=["purchase_date"])
    records = [
        ("READ", "purchases", read_obs),
        ("TRANSFORM", "current_version", cur_obs),
        ("TRANSFORM", "drop_cancelled", kept_obs),
        ("WRITE", "purchase_daily", write_obs),
    ]
    return lineage_table(spark, records, f"{run_dir}/lineage")


PURCHASE_ETL_LINEAGE_SQL = f"""
SELECT * FROM (VALUES
  (1, 'READ', 'purchases', (SELECT count(*) FROM purchases)),
  (2, 'TRANSFORM', 'current_version', (SELECT count(DISTINCT purchase_id) FROM purchases)),
  (3, 'TRANSFORM', 'drop_cancelled', (SELECT count(*) FROM ({CURRENT_PURCHASES_SQL}) WHERE status <> 'cancelled')),
  (4, 'WRITE', 'purchase_daily', (SELECT count(*) FROM ({CURRENT_PURCHASES_SQL}) WHERE status <> 'cancelled'))
) t(seq, action, name, row_count)
"""
