"""Whether the stored tables still fit together: rows that refer to something that is not there."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.quality import reference_counts
from tablesmith.sources.tables import load

#: Child column and the parent column that it refers to, each as ``table.column``.
REFERENCES = (
    ("purchases.member_id", "members.member_id"),
    ("activity.user_id", "members.member_id"),
    ("scoring_samples.member_id", "members.member_id"),
    ("staff.manager_id", "staff.emp_id"),
    ("staff.dept_code", "departments.dept_code"),
    ("departments.parent_code", "departments.dept_code"),
    ("customer.c_nationkey", "nation.n_nationkey"),
    ("supplier.s_nationkey", "nation.n_nationkey"),
    ("orders.o_custkey", "customer.c_custkey"),
    ("lineitem.l_orderkey", "orders.o_orderkey"),
    ("lineitem.l_partkey", "part.p_partkey"),
    ("lineitem.l_suppkey", "supplier.s_suppkey"),
)


def reference_integrity_report(spark: SparkSession, root: str, references: Iterable[tuple[str, str]] = REFERENCES) -> DataFrame:
    """For each reference between two tables: rows, NULLs, and rows and distinct values without a parent."""

    def report(child: str, parent: str) -> DataFrame:
        (table, column), (other, key) = child.split("."), parent.split(".")
        counts = reference_counts(load(spark, root, table), column, load(spark, root, other), key)
        return counts.select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), "*")

    return reduce(DataFrame.unionAll, (report(child, parent) for child, parent in references))


def _reference_sql(child: str, parent: str) -> str:
    (table, column), (other, key) = child.split("."), parent.split(".")
    orphan = f"{column} IS NOT NULL AND NOT EXISTS (FROM {other} p WHERE p.{key} = c.{column})"
    return (f"SELECT '{child}' AS child, '{parent}' AS parent, count(*) AS total_rows, count(*) FILTER (WHERE {column} IS NULL) AS null_rows, "
            f"count(*) FILTER (WHERE orphan) AS orphan_rows, count(DISTINCT {column}) FILTER (WHERE orphan) AS orphan_values "
            f"FROM (SELECT {column}, {orphan} AS orphan FROM {table} c)")


REFERENCE_INTEGRITY_REPORT_SQL = " UNION ALL ".join(_reference_sql(child, parent) for child, parent in REFERENCES)
