"""Masks keep only the stated part of well-formed values and redact the rest."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablesmith.functions.masking import REDACTED, mask_card, mask_email, mask_partial, mask_phone
from tablesmith.operators.privacy import decrypt_columns, encrypt_columns, secure_view, visible_columns


def test_masks(spark):
    # Made-up contact values for the test, well formed and malformed.
    rows = [
        (" alice@x.example ", "555-123-4567", "4111 1111 1111 1111"),
        ("al@x.example", "(555) 123-4567", "4111-1111-1111"),
        ("unknown", "+1 555 123 4567", "4111111111111111"),
        ("name@", "12345", None),
        (None, None, "abcd"),
    ]
    df = spark.createDataFrame(rows, "email string, phone string, card string")
    got = df.select(mask_email(F.col("email")).alias("e"), mask_phone(F.col("phone")).alias("p"),
                    mask_card(F.col("card")).alias("c")).collect()
    assert [tuple(r) for r in got] == [
        ("al****@x.example", "555-***-4567", "4111-****-****-1111"),
        (REDACTED, "555-***-4567", REDACTED),
        (REDACTED, REDACTED, "4111-****-****-1111"),
        (REDACTED, REDACTED, None),
        (None, None, REDACTED),
    ]


def test_partial(spark):
    df = spark.createDataFrame([("123-45-6789",), ("12",), (None,)], "ssn string")
    got = [r[0] for r in df.select(mask_partial(F.col("ssn"))).collect()]
    assert got == ["**********6789", REDACTED, None]


def test_encryption_round_trip_and_wrong_key(spark):
    key = "00" * 32
    other = "11" * 32
    df = spark.createDataFrame([(1, "123-45-6789"), (2, None)], "id long, ssn string")
    sealed = encrypt_columns(df, ["ssn"], key)
    tokens = [r["ssn"] for r in sealed.orderBy("id").collect()]
    assert tokens[0] != "123-45-6789" and tokens[1] is None and "\n" not in tokens[0]
    assert [r["ssn"] for r in decrypt_columns(sealed, ["ssn"], key).orderBy("id").collect()] == ["123-45-6789", None]
    assert [r["ssn"] for r in decrypt_columns(sealed, ["ssn"], other).orderBy("id").collect()] == [None, None]
    damaged = sealed.withColumn("ssn", F.concat(F.lit("AAAA"), F.col("ssn")))
    assert decrypt_columns(damaged, ["ssn"], key).where("ssn IS NOT NULL").count() == 0


def test_key_is_redacted_from_plans(spark):
    key = "ab" * 32
    df = spark.createDataFrame([(1, "x")], "id long, ssn string")
    plan = encrypt_columns(df, ["ssn"], key)._jdf.queryExecution().toString().lower()
    assert key not in plan


def test_column_policy():
    cols = ["emp_id", "full_name", "ssn", "salary", "performance_rating", "email"]
    assert visible_columns(cols, {"role": "manager"}) == ["emp_id", "full_name", "performance_rating", "email"]
    assert visible_columns(cols, {"role": "user"}) == ["emp_id", "full_name", "email"]
    assert visible_columns(cols, {"role": "guest"}) == ["emp_id", "full_name"]
    assert visible_columns(cols, None) == ["emp_id", "full_name"]


def test_row_policy(spark):
    df = spark.createDataFrame([(1, " eng ", "a"), (2, None, "b"), (3, "OPS", "c")], "emp_id long, dept_code string, login_id string")
    assert secure_view(df, {"role": "manager", "department": "eng"}).count() == 1
    assert secure_view(df, {"role": "user", "login_id": "c"}).collect()[0]["emp_id"] == 3
    assert secure_view(df, {"role": "admin"}).count() == 3
    assert secure_view(df, {"role": "nobody"}).count() == 0
