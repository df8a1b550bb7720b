"""Column masks for personal data.

Each mask keeps only the stated part of a well-formed value and replaces any
other non-NULL value with ``REDACTED``, so a malformed value never leaks in
full.  NULL stays NULL.  All masks are native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacement text for values that are not shown at all.
REDACTED = "***REDACTED***"
# Stars shown before the visible tail of a partial mask.
PARTIAL_PREFIX = "**********"


def _redact_unless(value: Column, ok: Column, shown: Column) -> Column:
    return F.when(value.isNull(), F.lit(None)).when(ok, shown).otherwise(F.lit(REDACTED))


def mask_email(col: Column) -> Column:
    """``al****@example.org``: two leading characters of a local part of 3 or more, and the domain."""
    v = F.trim(col)
    pattern = r"^([^@]{2})[^@]+@([^@]+)$"
    return _redact_unless(col, v.rlike(pattern), F.regexp_replace(v, pattern, "$1****@$2"))


def _digits(col: Column) -> Column:
    return F.regexp_replace(F.trim(col), r"[^0-9]", "")


def mask_phone(col: Column) -> Column:
    """Exactly 10 digits (separators ignored) become ``ddd-***-dddd``."""
    d = _digits(col)
    shown = F.concat(F.substring(d, 1, 3), F.lit("-***-"), F.substring(d, 7, 4))
    return _redact_unless(col, F.length(d) == 10, shown)


def mask_card(col: Column) -> Column:
    """Exactly 16 digits (separators ignored) become ``dddd-****-****-dddd``."""
    d = _digits(col)
    shown = F.concat(F.substring(d, 1, 4), F.lit("-****-****-"), F.substring(d, 13, 4))
    return _redact_unless(col, F.length(d) == 16, shown)


def hash_value(col: Column, bits: int = 256, salt: str | None = None) -> Column:
    """Lower-case hex SHA-2 of the UTF-8 text (optionally salted); NULL stays NULL."""
    text = F.concat(F.lit(salt), col) if salt else col
    return F.sha2(text, bits)


def mask_partial(col: Column, visible: int = 4) -> Column:
    """Ten stars then the last ``visible`` characters; shorter values are redacted."""
    shown = F.concat(F.lit(PARTIAL_PREFIX), F.substring(col, -visible, visible))
    return _redact_unless(col, F.char_length(col) >= visible, shown)


def redact(col: Column) -> Column:
    """Every value, NULL included, becomes ``REDACTED``."""
    return F.lit(REDACTED)


def apply_masks(df, policy: dict[str, callable]):
    """Apply a column-to-mask policy to a table in one projection."""
    return df.withColumns({c: fn(F.col(c)) for c, fn in policy.items()})
