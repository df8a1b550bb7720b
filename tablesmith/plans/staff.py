"""Jobs over the staff master (personal data) and the department list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.scalars import age_band
from tablesmith.functions.masking import REDACTED, hash_value, mask_card, mask_email, mask_partial, mask_phone, redact
from tablesmith.functions.udfs import caught, register_sql_function
from tablesmith.operators.components import components
from tablesmith.operators.privacy import audit_columns, decrypt_columns, encrypt_columns, secure_rows, secure_view
from tablesmith.operators.quality import rule_report
from tablesmith.session import new_work_dir, store
from tablesmith.sources.databases import range_predicates, read_jdbc, write_jdbc
from tablesmith.sources.tables import load
from tablesmith.sources.writers import write_table

MANAGER_OF_ENG = {"role": "manager", "department": "ENG"}


def staff_masked_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Staff emails, phones and card numbers masked for sharing."""
    staff = load(spark, root, "staff")
    return staff.select(
        "emp_id",
        mask_email(F.col("email")).alias("email_masked"),
        mask_phone(F.col("phone")).alias("phone_masked"),
        mask_card(F.col("card_number")).alias("card_masked"),
    )


STAFF_MASKED_CONTACTS_SQL = """
WITH s AS (SELECT emp_id, trim(email) AS e, regexp_replace(trim(phone), '[^0-9]', '', 'g') AS p,
                  regexp_replace(trim(card_number), '[^0-9]', '', 'g') AS c, email, phone, card_number FROM staff)
SELECT emp_id,
  CASE WHEN email IS NULL THEN NULL
       WHEN regexp_full_match(e, '([^@]{2})[^@]+@([^@]+)') THEN regexp_replace(e, '^([^@]{2})[^@]+@([^@]+)$', '\\1****@\\2')
       ELSE '***REDACTED***' END AS email_masked,
  CASE WHEN phone IS NULL THEN NULL WHEN length(p) = 10 THEN substr(p, 1, 3) || '-***-' || substr(p, 7, 4)
       ELSE '***REDACTED***' END AS phone_masked,
  CASE WHEN card_number IS NULL THEN NULL WHEN length(c) = 16 THEN substr(c, 1, 4) || '-****-****-' || substr(c, 13, 4)
       ELSE '***REDACTED***' END AS card_masked
FROM s
"""


def staff_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256 pseudonyms and partial masks of SSNs; salaries fully redacted."""
    staff = load(spark, root, "staff")
    return staff.select(
        "emp_id",
        hash_value(F.col("ssn")).alias("ssn_hash"),
        mask_partial(F.col("ssn"), 4).alias("ssn_partial"),
        redact(F.col("salary")).alias("salary_redacted"),
    )


STAFF_PSEUDONYMS_SQL = """
SELECT emp_id, sha256(ssn) AS ssn_hash,
  CASE WHEN ssn IS NULL THEN NULL WHEN length(ssn) >= 4 THEN '**********' || right(ssn, 4) ELSE '***REDACTED***' END AS ssn_partial,
  '***REDACTED***' AS salary_redacted
FROM staff
"""


def staff_row_security(spark: SparkSession, root: str, caller: dict | None = None) -> DataFrame:
    """Staff rows visible to a caller (default: the manager of ENG)."""
    return secure_rows(load(spark, root, "staff"), caller or MANAGER_OF_ENG)


STAFF_ROW_SECURITY_SQL = "SELECT * FROM staff WHERE upper(trim(dept_code)) = 'ENG'"


def staff_column_security(spark: SparkSession, root: str, caller: dict | None = None) -> DataFrame:
    """Staff rows and columns visible to a caller (default: a user, the lowest emp_id)."""
    staff = load(spark, root, "staff")
    if caller is None:
        login = staff.agg(F.min_by("login_id", "emp_id").alias("l")).first()["l"]
        caller = {"role": "user", "login_id": login}
    return secure_view(staff, caller)


STAFF_COLUMN_SECURITY_SQL = """
SELECT emp_id, full_name, email, phone, card_number, age, city, dept_code, manager_id, hired_on, login_id, notes
FROM staff WHERE login_id = (SELECT arg_min(login_id, emp_id) FROM staff)
"""

# A fixed demonstration key (32 bytes, hex).  Real jobs pass their own key.
DEMO_KEY_HEX = "000102030405060708090a0b0c0d0e0f101112131415161718191a1b1c1d1e1f"


def staff_encrypt_roundtrip(spark: SparkSession, root: str, key_hex: str = DEMO_KEY_HEX) -> DataFrame:
    """Encrypt SSNs and card numbers, store them, read back and decrypt."""
    staff = load(spark, root, "staff").select("emp_id", "ssn", "card_number")
    sealed = encrypt_columns(staff, ["ssn", "card_number"], key_hex)
    path = f"{new_work_dir(spark, 'staff-sealed')}/staff"
    write_table(sealed, path)
    return decrypt_columns(spark.read.parquet(path), ["ssn", "card_number"], key_hex)


STAFF_ENCRYPT_ROUNDTRIP_SQL = "SELECT emp_id, ssn, card_number FROM staff"

AUDIT_AT = "2025-04-01T12:00:00Z"


def staff_audit_columns(spark: SparkSession, root: str) -> DataFrame:
    """Staff rows stamped with the acting user, time and operation."""
    return audit_columns(load(spark, root, "staff"), "etl_service", "UPDATE", AUDIT_AT)


STAFF_AUDIT_COLUMNS_SQL = """
SELECT *, 'etl_service' AS audit_user, TIMESTAMPTZ '2025-04-01 12:00:00+00' AS audit_timestamp,
  'UPDATE' AS audit_operation FROM staff
"""

AUDIT_LOG_SCHEMA = "seq int, user_id string, table_name string, operation string, row_count bigint, logged_at timestamp"


class AuditedSession:
    """Reads and writes whose row counts are recorded without extra passes.

    Counts are observed while the data flows through the caller's own
    actions; records are resolved and appended when ``flush`` runs.
    """
    def __init__(self, spark: SparkSession, user: str, at: dt.datetime):
        self.spark = spark
        self.user = user
        self.at = at
        self.pending: list[tuple[str, str, object]] = []

    def read(self, df: DataFrame, table_name: str) -> DataFrame:
        obs = Observation(f"audit_read_{len(self.pending)}")
        self.pending.append((table_name, "READ", obs))
        return df.observe(obs, F.count(F.lit(1)).alias("rows"))

    def read_stored(self, path: str, table_name: str) -> DataFrame:
        """Read a stored Parquet table; its row count comes from file footers."""
        df = self.spark.read.parquet(path)
        self.pending.append((table_name, "READ", df.count()))
        return df

    def write(self, df: DataFrame, path: str, table_name: str) -> None:
        obs = Observation(f"audit_write_{len(self.pending)}")
        write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
        self.pending.append((table_name, "WRITE", obs))

    def flush(self, audit_path: str) -> DataFrame:
        rows = []
        for i, (name, op, obs) in enumerate(self.pending):
            count = obs if isinstance(obs, int) else int(obs.get["rows"])
            rows.append((i + 1, self.user, name, op, count, self.at))
        log = self.spark.createDataFrame(rows, AUDIT_LOG_SCHEMA).withColumn("log_date", F.to_date("logged_at"))
        write_table(log, audit_path, mode="append", partition_by=["log_date"])
        return log


def staff_access_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Audit a read of staff, a write of the ENG manager's view and a read of it."""
    run_dir = new_work_dir(spark, "audit")
    at = dt.datetime(2025, 4, 1, 9, 0, 0, tzinfo=dt.timezone.utc)
    session = AuditedSession(spark, "analyst7", at)
    staff = session.read(load(spark, root, "staff"), "staff")
    session.write(secure_rows(staff, MANAGER_OF_ENG), f"{run_dir}/staff_eng", "staff_eng")
    session.read_stored(f"{run_dir}/staff_eng", "staff_eng")
    session.flush(f"{run_dir}/audit_log")
    return spark.read.schema(AUDIT_LOG_SCHEMA + ", log_date date").parquet(f"{run_dir}/audit_log").select(
        "seq", "user_id", "table_name", "operation", "row_count", "logged_at", "log_date"
    )


STAFF_ACCESS_AUDIT_LOG_SQL = """
SELECT * FROM (VALUES
  (1, 'analyst7', 'staff', 'READ', (SELECT count(*) FROM staff)),
  (2, 'analyst7', 'staff_eng', 'WRITE', (SELECT count(*) FROM staff WHERE upper(trim(dept_code)) = 'ENG')),
  (3, 'analyst7', 'staff_eng', 'READ', (SELECT count(*) FROM staff WHERE upper(trim(dept_code)) = 'ENG'))
) t(seq, user_id, table_name, operation, row_count),
(SELECT TIMESTAMPTZ '2025-04-01 09:00:00+00' AS logged_at, DATE '2025-04-01' AS log_date)
"""


def staff_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each staff validation rule, with the share of valid rows."""
    rules = [
        ("email_present", F.col("email").isNotNull() & F.col("email").contains("@")),
        ("age_in_range", F.col("age").between(0, 150)),
        ("salary_non_negative", F.col("salary") >= 0),
        ("department_present", F.col("dept_code").isNotNull()),
    ]
    return rule_report(load(spark, root, "staff"), rules)


STAFF_QUALITY_RULES_SQL = """
WITH r AS (SELECT * FROM (VALUES
  ('email_present', (SELECT count(*) FILTER (WHERE NOT (email IS NOT NULL AND contains(email, '@'))) FROM staff), 0),
  ('age_in_range', (SELECT count(*) FILTER (WHERE NOT (age BETWEEN 0 AND 150)) FROM staff),
                   (SELECT count(*) FILTER (WHERE age IS NULL) FROM staff)),
  ('salary_non_negative', (SELECT count(*) FILTER (WHERE salary < 0) FROM staff),
                          (SELECT count(*) FILTER (WHERE salary IS NULL) FROM staff)),
  ('department_present', (SELECT count(*) FILTER (WHERE dept_code IS NULL) FROM staff), 0)
) t(rule, invalid_count, unknown_count))
SELECT rule, (SELECT count(*) FROM staff) AS total, CAST(invalid_count AS BIGINT) AS invalid_count,
  CAST(unknown_count AS BIGINT) AS unknown_count,
  CASE WHEN (SELECT count(*) FROM staff) > 0 THEN
    ((SELECT count(*) FROM staff) - invalid_count) * 100.0 / (SELECT count(*) FROM staff) END AS valid_percentage
FROM r
"""


def staff_department_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Department and parent department names per employee; 'UNKNOWN' when unmatched."""
    staff = load(spark, root, "staff").select("emp_id", F.upper(F.trim("dept_code")).alias("dept_code"))
    depts = load(spark, root, "departments")
    d = depts.select(F.col("dept_code").alias("_code"), "dept_name", "parent_code")
    p = depts.select(F.col("dept_code").alias("_pcode"), F.col("dept_name").alias("parent_name"))
    joined = staff.join(d, staff["dept_code"] == d["_code"], "left").join(p, F.col("parent_code") == F.col("_pcode"), "left")
    return joined.select(
        "emp_id", "dept_code", F.coalesce("dept_name", F.lit("UNKNOWN")).alias("dept_name"),
        F.when(F.col("_code").isNotNull(), F.col("parent_name")).alias("parent_name"),
    )


STAFF_DEPARTMENT_LOOKUP_SQL = """
SELECT s.emp_id, upper(trim(s.dept_code)) AS dept_code, coalesce(d.dept_name, 'UNKNOWN') AS dept_name, p.dept_name AS parent_name
FROM staff s LEFT JOIN departments d ON upper(trim(s.dept_code)) = d.dept_code
LEFT JOIN departments p ON d.parent_code = p.dept_code
"""


def staff_with_manager(spark: SparkSession, root: str) -> DataFrame:
    """Each employee with the manager's name and department, as stored."""
    staff = load(spark, root, "staff")
    mgr = staff.select(F.col("emp_id").alias("_mgr_id"), F.col("full_name").alias("manager_name"),
                       F.col("dept_code").alias("manager_dept"))
    joined = staff.join(mgr, staff["manager_id"] == mgr["_mgr_id"], "left")
    return joined.select("emp_id", "full_name", "manager_id", "manager_name", "manager_dept")


STAFF_WITH_MANAGER_SQL = """
SELECT e.emp_id, e.full_name, e.manager_id, m.full_name AS manager_name, m.dept_code AS manager_dept
FROM staff e LEFT JOIN staff m ON e.manager_id = m.emp_id
"""

def reporting_levels(staff: DataFrame, with_path: bool = False) -> DataFrame:
    """``emp_id, root_id, level, path`` of every employee reachable from a top manager (level 0).

    Every round doubles the distance that an employee looks up, so the number
    of rounds grows with the logarithm of the deepest chain.  A round in which
    no employee settles leaves only management cycles; those are not reached,
    nor are employees under a manager who does not exist.  ``path`` lists the
    managers from the top down to the employee; it is empty without ``with_path``.
    """
    own = F.array("emp_id") if with_path else F.array().cast("array<long>")
    rows = staff.select(F.col("emp_id").cast("long").alias("emp_id"), F.col("manager_id").cast("long").alias("above"))
    known = rows.where("above is null").select("emp_id", F.col("emp_id").alias("root_id"), F.lit(0).alias("level"), own.alias("path"))
    waiting = rows.where("above is not null").select("emp_id", "above", F.lit(1).alias("level"), own.alias("path"))
    left = waiting.count()
    while left:
        met = known.select(F.col("emp_id").alias("_id"), "root_id", F.lit(None).cast("long").alias("_above"), F.col("level").alias("_level"), F.col("path").alias("_path")).unionAll(
            waiting.select("emp_id", F.lit(None).cast("long"), "above", "level", "path")
        )
        moved = store(waiting.join(met, F.col("above") == F.col("_id")).select(
            "emp_id", "root_id", F.col("_above").alias("above"), (F.col("level") + F.col("_level")).alias("level"), F.concat("_path", "path").alias("path")
        ), "reporting-lines")
        known = known.unionAll(moved.where("root_id is not null").select(*known.columns))
        waiting = moved.where("root_id is null").select(*waiting.columns)
        before, left = left, waiting.count()
        if left == before:
            break
    return known


def staff_levels(spark: SparkSession, root: str) -> DataFrame:
    """Reporting depth and root of every employee reachable from a top manager."""
    return reporting_levels(load(spark, root, "staff")).drop("path")


STAFF_LEVELS_SQL = """
WITH RECURSIVE tree(emp_id, root_id, level) AS (
  SELECT emp_id, emp_id, 0 FROM staff WHERE manager_id IS NULL
  UNION ALL
  SELECT s.emp_id, t.root_id, t.level + 1 FROM staff s JOIN tree t ON s.manager_id = t.emp_id
)
SELECT emp_id, root_id, CAST(level AS INTEGER) AS level FROM tree
"""


def reports_below(staff: DataFrame) -> DataFrame:
    """``emp_id, all_reports, payroll`` of everyone with other employees below them, at any depth.

    Each round knows, for every employee, the totals of all people fewer than
    ``2 ** round`` steps below and the manager ``2 ** round`` steps above, and
    hands the totals up to that manager.  So the number of rounds grows with
    the logarithm of the deepest chain, and a round costs one pass over the staff.

    The managers that someone still has above them become fewer with every
    round until only those in management cycles are left.  In a cycle everyone
    is below everyone else, together with all who report into it.
    """
    people = staff.select("emp_id", F.lit(1).cast("long").alias("people"), F.coalesce("salary", F.lit(0)).cast("long").alias("pay"), "manager_id")
    known = staff.select(F.col("emp_id").alias("manager_id"))
    lines = people.join(known, "manager_id", "left_semi").select("emp_id", F.col("manager_id").alias("above"))
    now = store(people.drop("manager_id").join(lines, "emp_id", "left"), "org-totals")
    managers = now.agg(F.count_distinct("above")).first()[0]
    while managers:
        handed = now.where("above is not null").groupBy("above").agg(F.sum("people").alias("_people"), F.sum("pay").alias("_pay"))
        higher = now.select(F.col("emp_id").alias("_id"), F.col("above").alias("_above"))
        now = store(
            now.join(handed.withColumnRenamed("above", "_to"), F.col("emp_id") == F.col("_to"), "left").join(higher, F.col("above") == F.col("_id"), "left").select(
                "emp_id", (F.col("people") + F.coalesce("_people", F.lit(0))).alias("people"),
                (F.col("pay") + F.coalesce("_pay", F.lit(0))).alias("pay"), F.col("_above").alias("above"),
            ), "org-totals")
        before, managers = managers, now.agg(F.count_distinct("above")).first()[0]
        if managers == before:
            break
    cycle = now.where("above is not null").select(F.col("above").alias("emp_id")).distinct()
    totals = now.join(cycle, "emp_id", "left_anti").select("emp_id", "people", "pay")
    if managers:
        cycle = store(cycle, "management-cycles")
        groups = components(lines.join(cycle, "emp_id", "left_semi").select(F.col("emp_id").alias("a"), F.col("above").alias("b")))
        # Someone who is their own manager has no link to anyone else.
        named = store(cycle.join(groups, F.col("emp_id") == F.col("node"), "left").select("emp_id", F.coalesce("component", "emp_id").alias("cycle")), "management-cycles")
        into = now.where("above is not null").select(F.col("emp_id").alias("_id"), "above").join(named, F.col("above") == named["emp_id"]).select("_id", "cycle")
        sums = into.join(people, F.col("_id") == people["emp_id"]).groupBy("cycle").agg(F.sum("people").alias("people"), F.sum("pay").alias("pay"))
        totals = totals.unionAll(named.join(sums, "cycle").select("emp_id", "people", "pay"))
    own = people.select("emp_id", F.col("pay").alias("_own"))
    return totals.where("people > 1").join(own, "emp_id").select(
        "emp_id", (F.col("people") - 1).alias("all_reports"), (F.col("pay") - F.col("_own")).alias("payroll")
    )


def manager_org_totals(spark: SparkSession, root: str) -> DataFrame:
    """Direct reports, headcount and payroll of everyone below each manager."""
    staff = load(spark, root, "staff")
    direct = staff.where("manager_id != emp_id").groupBy(F.col("manager_id").alias("emp_id")).agg(F.count(F.lit(1)).alias("direct_reports"))
    return reports_below(staff).join(direct, "emp_id").select("emp_id", "direct_reports", "all_reports", "payroll")


MANAGER_ORG_TOTALS_SQL = """
WITH RECURSIVE below(emp_id, report) AS (
  SELECT manager_id, emp_id FROM staff WHERE manager_id IN (SELECT emp_id FROM staff)
  UNION SELECT b.emp_id, s.emp_id FROM below b JOIN staff s ON s.manager_id = b.report
)
SELECT b.emp_id, count(*) FILTER (WHERE s.manager_id = b.emp_id) AS direct_reports, count(*) AS all_reports,
  CAST(coalesce(sum(s.salary), 0) AS BIGINT) AS payroll
FROM below b JOIN staff s ON s.emp_id = b.report WHERE b.emp_id <> b.report GROUP BY b.emp_id
"""

# Embedded in-memory database that lives inside the Spark driver's JVM.
EMBEDDED_DB_URL = "jdbc:derby:memory:tablesmith;create=true"
EMBEDDED_DB_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def department_database_roundtrip(spark: SparkSession, root: str, url: str = EMBEDDED_DB_URL,
                                  driver: str = EMBEDDED_DB_DRIVER, parts: int = 4) -> DataFrame:
    """Write departments to a database table, read them back split by cost-centre ranges."""
    depts = load(spark, root, "departments")
    write_jdbc(depts, url, "DEPARTMENTS", "overwrite", driver)
    bounds = depts.agg(F.min("cost_center").alias("lo"), F.max("cost_center").alias("hi")).first()
    preds = range_predicates("cost_center", int(bounds["lo"] or 0), int(bounds["hi"] or 0), parts)
    return read_jdbc(spark, url, "DEPARTMENTS", preds, driver)


DEPARTMENT_DATABASE_ROUNDTRIP_SQL = "SELECT * FROM departments"

HEADCOUNT_QUERY = """
SELECT upper(trim(dept_code)) AS dept_code, count(*) AS staff,
  CAST(try_divide(sum(salary), count(salary)) AS DOUBLE) AS avg_salary,
  count_if(age < 18) AS minors, count_if(age >= 65) AS seniors, count_if(age IS NULL) AS age_unknown
FROM {staff}
WHERE dept_code IS NOT NULL
GROUP BY upper(trim(dept_code))
HAVING count(*) >= :min_staff
"""


def department_headcount(spark: SparkSession, root: str, min_staff: int = 5) -> DataFrame:
    """Departments with at least ``min_staff`` employees: headcount, mean salary and age bands.

    Written as SQL with a named parameter; the DataFrame is bound as a
    relation, so the statement is planned like any other query.
    """
    staff = load(spark, root, "staff")
    return spark.sql(HEADCOUNT_QUERY, args={"min_staff": min_staff}, staff=staff)


DEPARTMENT_HEADCOUNT_SQL = """
SELECT upper(trim(dept_code)) AS dept_code, count(*) AS staff,
  CAST(sum(salary) AS DOUBLE) / nullif(count(salary), 0) AS avg_salary,
  count(*) FILTER (WHERE age < 18) AS minors, count(*) FILTER (WHERE age >= 65) AS seniors,
  count(*) FILTER (WHERE age IS NULL) AS age_unknown
FROM staff WHERE dept_code IS NOT NULL GROUP BY 1 HAVING count(*) >= 5
"""


def staff_age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Employees per age band (minor, adult, senior, unknown) with their salary total."""
    staff = load(spark, root, "staff")
    return staff.groupBy(age_band(F.col("age")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("staff"), F.sum("salary").alias("salary_total")
    )


STAFF_AGE_BANDS_SQL = """
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN 'minor' WHEN age < 65 THEN 'adult' ELSE 'senior' END
  AS age_band, count(*) AS staff, CAST(sum(salary) AS BIGINT) AS salary_total
FROM staff GROUP BY 1
"""

def staff_reporting_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every employee with the chain of managers from the top (root first) and whether a root reaches them.

    Employees under a dangling manager or inside a management cycle are
    listed as not reachable, with no path.
    """
    staff = load(spark, root, "staff").select("emp_id", "manager_id")
    reached = reporting_levels(staff, with_path=True).withColumn("reachable", F.lit(True))
    return staff.select("emp_id").join(reached, "emp_id", "left").select(
        "emp_id", "root_id", "level", "path", F.coalesce("reachable", F.lit(False)).alias("reachable")
    )


STAFF_REPORTING_PATHS_SQL = """
WITH RECURSIVE tree(emp_id, root_id, level, path) AS (
  SELECT emp_id, emp_id, 0, [emp_id] FROM staff WHERE manager_id IS NULL
  UNION ALL
  SELECT s.emp_id, t.root_id, t.level + 1, list_append(t.path, s.emp_id)
  FROM staff s JOIN tree t ON s.manager_id = t.emp_id
)
SELECT s.emp_id, t.root_id, CAST(t.level AS INTEGER) AS level, t.path, t.emp_id IS NOT NULL AS reachable
FROM staff s LEFT JOIN tree t ON s.emp_id = t.emp_id
"""


def has_check_digit(number: str | None) -> bool:
    """Luhn check of a 16-digit card number with any blanks or dashes; raises ``ValueError`` if it is none."""
    if number is None:
        raise ValueError("null_input")
    digits = number.replace(" ", "").replace("-", "")
    if not (digits.isascii() and digits.isdigit()):
        raise ValueError("not_digits")
    if len(digits) != 16:
        raise ValueError("bad_length")
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def staff_card_check(spark: SparkSession, root: str) -> DataFrame:
    """Check every card number by a function that SQL calls as ``card_check``; errors stay with their row."""
    register_sql_function(spark, "card_check", caught(has_check_digit), "valid boolean, error string")
    staff = load(spark, root, "staff")
    return spark.sql("SELECT emp_id, c.* FROM (SELECT emp_id, card_check(card_number) AS c FROM {staff})", staff=staff)


STAFF_CARD_CHECK_SQL = """
WITH c AS (SELECT emp_id, replace(replace(card_number, ' ', ''), '-', '') AS d FROM staff),
e AS (SELECT *, CASE WHEN d IS NULL THEN 'null_input' WHEN NOT regexp_full_match(d, '[0-9]+') THEN 'not_digits' WHEN length(d) <> 16 THEN 'bad_length' END AS error FROM c)
SELECT emp_id, CASE WHEN error IS NULL THEN list_sum(list_transform(range(16), lambda i:
  CASE WHEN i % 2 = 1 THEN CAST(d[i + 1] AS INTEGER) ELSE (2 * CAST(d[i + 1] AS INTEGER)) // 10 + (2 * CAST(d[i + 1] AS INTEGER)) % 10 END)) % 10 = 0 END AS valid, error
FROM e
"""

#: A run without white space that holds "@"; it is matched from its start only.
EMAIL_RUN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D@]*+@[^\x20\x09-\x0D]*+"
PHONE_FORMS = (
    r"(?:\+1 )?(?<![0-9])(?:[0-9]{10}|[0-9]{3}-[0-9]{3}-[0-9]{4}|[0-9]{3} [0-9]{3} [0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4})(?![0-9])"
)


def redact_contacts(df: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_redacted`` without email addresses and phone numbers, and ``redactions``, how many there were."""
    without_emails = F.regexp_replace(column, EMAIL_RUN, REDACTED)
    found = F.regexp_count(column, F.lit(EMAIL_RUN)) + F.regexp_count(without_emails, F.lit(PHONE_FORMS))
    return df.withColumns({
        f"{column}_redacted": F.regexp_replace(without_emails, PHONE_FORMS, REDACTED),
        "redactions": F.coalesce(found, F.lit(0)).cast("int"),
    })


def staff_notes_redacted(spark: SparkSession, root: str) -> DataFrame:
    """Notes on staff without email addresses and phone numbers, fit to be shared."""
    return redact_contacts(load(spark, root, "staff").select("emp_id", "notes"), "notes").drop("notes")
