"""Filters of documents take tables with any further columns, whatever their names."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

#: The columns that filters of documents read.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def any_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Give further columns neutral names while ``operator`` works, so that none clashes with its own."""

    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        others = {c: f"further_column_{i}" for i, c in enumerate(docs.columns) if c not in DOCUMENT_COLUMNS}
        found = operator(docs.withColumnsRenamed(others), *args, **options)
        return found.withColumnsRenamed({new: old for old, new in others.items()})

    return run
