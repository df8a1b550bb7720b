"""Access control, encryption and audit stamps.

Policies are plain mappings from a caller's role to a row predicate or a
column list; unknown roles see nothing (deny by default).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_filter(caller: dict, dept_col: str = "dept_code", login_col: str = "login_id") -> Column:
    """Rows a caller may see: admin all, manager own department, user own row, else none."""
    role = (caller or {}).get("role")
    if role == "admin":
        return F.lit(True)
    if role == "manager" and caller.get("department") is not None:
        return F.coalesce(F.upper(F.trim(F.col(dept_col))) == F.lit(caller["department"].upper()), F.lit(False))
    if role == "user" and caller.get("login_id") is not None:
        return F.coalesce(F.col(login_col) == F.lit(caller["login_id"]), F.lit(False))
    return F.lit(False)


HIDDEN_COLUMNS = {
    "admin": [],
    "manager": ["ssn", "salary"],
    "user": ["ssn", "salary", "performance_rating"],
}
MINIMAL_COLUMNS = ["emp_id", "full_name"]


def visible_columns(columns: Sequence[str], caller: dict) -> list[str]:
    """Columns a caller's role may see; unknown roles get only the minimal identity columns."""
    role = (caller or {}).get("role")
    if role in HIDDEN_COLUMNS:
        hidden = set(HIDDEN_COLUMNS[role])
        return [c for c in columns if c not in hidden]
    return [c for c in MINIMAL_COLUMNS if c in columns]


def secure_rows(df: DataFrame, caller: dict) -> DataFrame:
    return df.where(row_filter(caller))


def secure_view(df: DataFrame, caller: dict) -> DataFrame:
    """Row filter first, then the role's columns."""
    return secure_rows(df, caller).select(*visible_columns(df.columns, caller))


CIPHER_KEY = "_cipher_key"


def with_key(df: DataFrame, key_hex: str) -> DataFrame:
    """Add the key as a column from a one-row table.

    A literal would show in plans and in the event log; data does not.
    """
    key = df.sparkSession.createDataFrame([(bytearray.fromhex(key_hex),)], f"{CIPHER_KEY} binary")
    return df.crossJoin(F.broadcast(key))


def encrypt_columns(df: DataFrame, columns: Sequence[str], key_hex: str) -> DataFrame:
    """AES-GCM encrypt each column to base64 text (one line); NULL stays NULL.

    GCM authenticates the token, so a wrong key or a damaged token fails to
    decrypt instead of giving garbage.  The key must be 16, 24 or 32 bytes.
    """
    enc = {c: F.regexp_replace(F.base64(F.aes_encrypt(F.col(c), F.col(CIPHER_KEY), F.lit("GCM"))), r"\s", "") for c in columns}
    return with_key(df, key_hex).withColumns({c: F.when(F.col(c).isNotNull(), e) for c, e in enc.items()}).drop(CIPHER_KEY)


def decrypt_columns(df: DataFrame, columns: Sequence[str], key_hex: str) -> DataFrame:
    """Reverse ``encrypt_columns``; a wrong key or damaged token gives NULL."""
    dec = {
        c: F.try_aes_decrypt(F.try_to_binary(F.col(c), F.lit("base64")), F.col(CIPHER_KEY), F.lit("GCM")).cast("string")
        for c in columns
    }
    return with_key(df, key_hex).withColumns(dec).drop(CIPHER_KEY)


def audit_columns(df: DataFrame, user: str, operation: str, at: str | None = None) -> DataFrame:
    """Stamp rows with ``audit_user``, ``audit_timestamp`` and ``audit_operation``."""
    ts = F.lit(at).cast("timestamp") if at else F.current_timestamp()
    return df.withColumns({"audit_user": F.lit(user), "audit_timestamp": ts, "audit_operation": F.lit(operation)})
