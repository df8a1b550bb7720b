"""Pipeline metrics, lineage and audit records without extra passes.

Row counts come from ``DataFrame.observe``: the counts are gathered while the
one real action (the write) runs, so recording a stage costs no extra scan.
Observations are read only after that action has finished.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.dedup import distinct_events
from tablesmith.operators.events import clean_events
from tablesmith.sources.writers import write_table

STAGE_METRICS_SCHEMA = "stage string, position int, row_count bigint, column_count int, schema string"
LINEAGE_SCHEMA = "seq int, action string, name string, row_count bigint"


def schema_text(df: DataFrame) -> str:
    """Column names and Spark SQL types as ``'name type'`` joined by ``', '``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` with a row counter attached under ``name``."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_ingest(spark: SparkSession, activity: DataFrame, run_dir: str) -> DataFrame:
    """Run the activity ingest once and store per-stage row counts and schemas.

    Stages: ``read`` (all rows), ``deduplicated`` (distinct events) and
    ``written`` (rows written).  The metrics table is stored under
    ``run_dir/metrics`` and returned as read back.
    """
    read_df, read_obs = observed(activity, "read")
    dedup_df, dedup_obs = observed(distinct_events(read_df), "deduplicated")
    final_df, write_obs = observed(clean_events(dedup_df), "written")
    write_table(final_df, f"{run_dir}/events", partition_by=["event_date"])
    stages = [("read", read_df, read_obs), ("deduplicated", dedup_df, dedup_obs), ("written", final_df, write_obs)]
    rows = [
        (name, i + 1, int(obs.get["rows"]), len(df.columns), schema_text(df))
        for i, (name, df, obs) in enumerate(stages)
    ]
    metrics = spark.createDataFrame(rows, STAGE_METRICS_SCHEMA)
    metrics.coalesce(1).write.mode("overwrite").parquet(f"{run_dir}/metrics")
    return spark.read.parquet(f"{run_dir}/metrics")


def lineage_table(spark: SparkSession, records: Sequence[tuple[str, str, Observation]], path: str) -> DataFrame:
    """Store READ / TRANSFORM / WRITE records with observed row counts, in order."""
    rows = [(i + 1, action, name, int(obs.get["rows"])) for i, (action, name, obs) in enumerate(records)]
    table = spark.createDataFrame(rows, LINEAGE_SCHEMA)
    table.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
