"""Order-dependent operators that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so
a key holding a third of the table becomes a third of the job in one task.
These operators cut every large key into slices along its ordering column:

1. sample rows at a rate that gives about ``SAMPLES_PER_SLICE`` sampled
   rows per ``slice_rows`` rows (the sample is a seeded hash of the row, so
   it is repeatable; only sampled rows are shuffled);
2. per key, sort the sampled ordering values and take every
   ``SAMPLES_PER_SLICE``-th as a cut point.  Keys with fewer samples than
   that are small and get no cuts.  A key gets about
   ``rows_of_key / slice_rows`` cuts, at most ``rows / slice_rows`` in all,
   so the cut table is small enough to broadcast;
3. give each row its slice number: how many of its key's cut points lie at
   or below its ordering value, found by binary search (small keys are
   slice 0).

The slice is a deterministic function of the row, so a recomputed task gets
the same answer.  Work then runs per ``(key, slice)`` with ordinary windows,
and a small per-slice summary (row count, sum, last value) of the keys that
were cut carries state from one slice to the next.  It has about one row for
every ``slice_rows`` rows, so it is broadcast and the rows are shuffled once.  Results equal the single-window answer.

The slice size defaults to ``DEFAULT_SLICE_ROWS`` and can be set per session
with the ``tablesmith.slice.rows`` configuration key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"
#: Whether the row's key was cut; only such keys carry anything from slice to slice.
CUT = "_was_cut"
DEFAULT_SLICE_ROWS = 1_000_000
SAMPLES_PER_SLICE = 20
SAMPLE_SEED = 17
# Enough halvings for 2**20 cut points per key.
SEARCH_STEPS = 21
SLICE_ROWS_CONF = "tablesmith.slice.rows"


def _slice_rows(df: DataFrame, slice_rows: int | None) -> int:
    if slice_rows:
        return int(slice_rows)
    conf = df.sparkSession.conf.get(SLICE_ROWS_CONF, None)
    return int(conf) if conf else DEFAULT_SLICE_ROWS


def _key_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, broadcast: bool = False) -> DataFrame:
    """Join on ``keys`` treating NULL as a value; ``right``'s key columns are dropped."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def count_at_or_below(cuts: Column, value: Column, steps: int = SEARCH_STEPS) -> Column:
    """Number of elements of the ascending array ``cuts`` that are ``<= value`` (binary search)."""

    def step(acc, _):
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        right = F.try_element_at(cuts, mid + 1) <= value
        done = lo >= hi
        return F.struct(
            F.when(done, lo).when(right, mid + 1).otherwise(lo).alias("lo"),
            F.when(done, hi).when(right, hi).otherwise(mid).alias("hi"),
        )

    start = F.struct(F.lit(0).alias("lo"), F.size(cuts).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)["lo"]


LAST_SLICE = 1 << 30


def with_slices(df: DataFrame, by: Sequence[str], slice_on: Column, slice_rows: int | None = None,
                nulls_last: bool = False) -> DataFrame:
    """Add ``_was_cut`` and ``_slice``, the row's slice within its ``by`` group along ``slice_on``.

    ``slice_on`` is numeric and non-decreasing in the wanted order (negate a
    value for a descending order).  Rows with equal ``slice_on`` always share
    a slice.  A NULL goes to the first slice, or after all others with
    ``nulls_last``.
    """
    limit = _slice_rows(df, slice_rows)
    keyed = df.withColumn("_slice_on", slice_on.cast("double"))
    rate = min(1.0, SAMPLES_PER_SLICE / limit)
    row_hash = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns], F.lit(SAMPLE_SEED)), F.lit(1 << 30)) / float(1 << 30)
    sample = keyed.where(F.col("_slice_on").isNotNull() & (row_hash < F.lit(rate))).select(*by, "_slice_on")
    sampled = sample.groupBy(*by).agg(F.array_sort(F.collect_list("_slice_on")).alias("_sorted"))
    cuts = sampled.where(F.size("_sorted") >= SAMPLES_PER_SLICE).select(
        *by, F.filter("_sorted", lambda x, i: (i + 1) % SAMPLES_PER_SLICE == 0).alias("_cuts")
    )
    joined = _key_join(keyed, cuts, by, "left", broadcast=True)
    null_slice = F.lit(LAST_SLICE if nulls_last else 0)
    slice_no = (
        F.when(F.col("_cuts").isNull(), F.lit(0))
        .when(F.col("_slice_on").isNull(), null_slice)
        .otherwise(count_at_or_below(F.col("_cuts"), F.col("_slice_on")))
    )
    return joined.withColumns({SLICE: slice_no.cast("int"), CUT: F.col("_cuts").isNotNull()}).drop("_cuts", "_slice_on")


def _ordering(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def _prepare(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    if by:
        return df, list(by), False
    return df.withColumn("_all", F.lit(0)), ["_all"], True


def row_positions(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    slice_on: Column,
    out: str = "position",
    count_out: str | None = None,
    slice_rows: int | None = None,
) -> DataFrame:
    """``row_number()`` within ``by`` by ``order`` (from 1), skew-balanced.

    ``order`` must be total within ``by`` (up to exact copies) and agree with
    ``slice_on``.  ``count_out`` adds the size of each row's group.
    """
    data, keys, added = _prepare(df, by)
    sliced = with_slices(data, keys, slice_on, slice_rows)
    local = Window.partitionBy(*keys, SLICE).orderBy(*_ordering(order))
    sliced = sliced.withColumn("_local", F.row_number().over(local))
    if count_out:
        sliced = sliced.withColumn("_uncut", F.count(F.lit(1)).over(Window.partitionBy(*keys, SLICE)))
    stats = sliced.where(CUT).groupBy(*keys, SLICE).agg(F.count(F.lit(1)).alias("_slice_rows"))
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_slice_rows").over(before), F.lit(0)))
    if count_out:
        stats = stats.withColumn(count_out, F.sum("_slice_rows").over(Window.partitionBy(*keys)))
    joined = _key_join(sliced, stats.drop("_slice_rows"), [*keys, SLICE], "left", broadcast=True)
    joined = joined.withColumn(out, (F.coalesce("_before", F.lit(0)) + F.col("_local")).cast("long"))
    if count_out:
        joined = joined.withColumn(count_out, F.coalesce(count_out, "_uncut")).drop("_uncut")
    joined = joined.drop(SLICE, CUT, "_local", "_before")
    return joined.drop("_all") if added else joined


def running_sum(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    slice_on: Column,
    value: str,
    out: str,
    position_out: str | None = None,
    slice_rows: int | None = None,
) -> DataFrame:
    """Cumulative sum of ``value`` (NULLs skipped) over rows up to this one.

    NULL while every value so far is NULL, like ``sum`` over a running frame.
    ``position_out`` also adds the row's position from 1 in the same pass.
    """
    data, keys, added = _prepare(df, by)
    sliced = with_slices(data, keys, slice_on, slice_rows)
    local = Window.partitionBy(*keys, SLICE).orderBy(*_ordering(order))
    frame = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sliced = sliced.withColumn("_local", F.sum(value).over(frame)).withColumn("_local_pos", F.row_number().over(local))
    stats = sliced.where(CUT).groupBy(*keys, SLICE).agg(F.sum(value).alias("_slice_sum"), F.count(F.lit(1)).alias("_slice_rows"))
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_carry", F.sum("_slice_sum").over(before))
    stats = stats.withColumn("_before", F.coalesce(F.sum("_slice_rows").over(before), F.lit(0)))
    joined = _key_join(sliced, stats.drop("_slice_sum", "_slice_rows"), [*keys, SLICE], "left", broadcast=True)
    total = F.when(F.col("_local").isNull() & F.col("_carry").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    )
    joined = joined.withColumn(out, total)
    if position_out:
        joined = joined.withColumn(position_out, (F.coalesce("_before", F.lit(0)) + F.col("_local_pos")).cast("long"))
    joined = joined.drop(SLICE, CUT, "_local", "_local_pos", "_carry", "_before")
    return joined.drop("_all") if added else joined


def running_values(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    slice_on: Column,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    slice_rows: int | None = None,
) -> DataFrame:
    """Replace columns by their running sum or greatest value up to each row, all in one pass.

    NULLs are skipped; a column is NULL until its first value.
    """
    data, keys, added = _prepare(df, by)
    sliced = with_slices(data, keys, slice_on, slice_rows)
    frame = Window.partitionBy(*keys, SLICE).orderBy(*_ordering(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = {c: F.sum for c in sums} | {c: F.max for c in maxima}
    stats = sliced.where(CUT).groupBy(*keys, SLICE).agg(*(fn(c).alias(f"_of_{c}") for c, fn in running.items()))
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(*keys, SLICE, *(fn(f"_of_{c}").over(before).alias(f"_before_{c}") for c, fn in running.items()))
    sliced = sliced.withColumns({c: fn(c).over(frame) for c, fn in running.items()})
    joined = _key_join(sliced, stats, [*keys, SLICE], "left", broadcast=True)
    carried = {c: F.coalesce(F.col(c) + F.col(f"_before_{c}"), c, f"_before_{c}") for c in sums}
    carried |= {c: F.greatest(c, f"_before_{c}") for c in maxima}
    joined = joined.withColumns(carried).drop(SLICE, CUT, *(f"_before_{c}" for c in running))
    return joined.drop("_all") if added else joined


def forward_fill(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    slice_on: Column,
    value: str,
    out: str,
    slice_rows: int | None = None,
) -> DataFrame:
    """Latest non-NULL ``value`` at or before each row; NULL before the first."""
    data, keys, added = _prepare(df, by)
    sliced = with_slices(data, keys, slice_on, slice_rows)
    local = Window.partitionBy(*keys, SLICE).orderBy(*_ordering(order))
    sliced = sliced.withColumn("_local", F.last(value, ignorenulls=True).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sliced = sliced.withColumn("_local_pos", F.row_number().over(local))
    stats = sliced.where(CUT).groupBy(*keys, SLICE).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col("_local_pos"))).alias("_slice_last")
    )
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_carry", F.last("_slice_last", ignorenulls=True).over(before)).drop("_slice_last")
    joined = _key_join(sliced, stats, [*keys, SLICE], "left", broadcast=True)
    joined = joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry"))).drop(SLICE, CUT, "_local", "_local_pos", "_carry")
    return joined.drop("_all") if added else joined


def neighbours(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    slice_on: Column,
    value: str,
    prev_out: str | None = None,
    next_out: str | None = None,
    slice_rows: int | None = None,
) -> DataFrame:
    """``lag`` and ``lead`` of ``value`` within ``by`` by ``order``.

    ``lag`` and ``lead`` run inside each slice; the first and last row of a
    slice take their neighbour from the previous or next slice of the same
    key, found in a small per-slice table of first and last values.
    """
    data, keys, added = _prepare(df, by)
    sliced = with_slices(data, keys, slice_on, slice_rows)
    local = Window.partitionBy(*keys, SLICE).orderBy(*_ordering(order))
    sliced = sliced.withColumns({
        "_lag": F.lag(value).over(local), "_lead": F.lead(value).over(local), "_rn": F.row_number().over(local),
    })
    stats = sliced.where(CUT).groupBy(*keys, SLICE).agg(
        F.min_by(value, "_rn").alias("_first_v"), F.max_by(value, "_rn").alias("_last_v"), F.max("_rn").alias("_rows"),
    )
    across = Window.partitionBy(*keys).orderBy(SLICE)
    stats = stats.select(
        *keys, SLICE, "_rows",
        F.lag("_last_v").over(across).alias("_prev_last"), F.lead("_first_v").over(across).alias("_next_first"),
    )
    joined = _key_join(sliced, stats, [*keys, SLICE], "left", broadcast=True)
    cols = {}
    if prev_out:
        cols[prev_out] = F.when(F.col(CUT) & (F.col("_rn") == 1), F.col("_prev_last")).otherwise(F.col("_lag"))
    if next_out:
        cols[next_out] = F.when(F.col(CUT) & (F.col("_rn") == F.col("_rows")), F.col("_next_first")).otherwise(F.col("_lead"))
    joined = joined.withColumns(cols).drop(SLICE, CUT, "_lag", "_lead", "_rn", "_rows", "_prev_last", "_next_first")
    return joined.drop("_all") if added else joined


def exact_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    p_out: str = "p",
    out: str = "value",
    slice_rows: int | None = None,
) -> DataFrame:
    """Exact percentiles of the non-NULL ``value`` per group.

    Linear interpolation between order statistics at position
    ``p * (n - 1)`` from 0, so ``p = 0.5`` is the median (the mean of the two
    middle values when ``n`` is even).  Values are never gathered into one
    task: every row gets its rank and its group's size from
    ``row_positions``, only the rows holding a needed order statistic pass
    a filter, and one small aggregate combines them.
    """
    data, keys, _ = _prepare(df.where(F.col(value).isNotNull()).select(*by, value), by)
    ranked = row_positions(data, keys, [F.col(value).asc()], F.col(value), out="_pos", count_out="_n", slice_rows=slice_rows)
    n = F.col("_n")
    needed = F.lit(False)
    aggs = [F.max("_n").alias("_n")]
    for i, p in enumerate(probabilities):
        h = F.lit(float(p)) * (n - 1)
        lo, hi = F.floor(h) + 1, F.ceil(h) + 1
        needed = needed | (F.col("_pos") == lo) | (F.col("_pos") == hi)
        aggs.append(F.max(F.when(F.col("_pos") == lo, F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(F.col("_pos") == hi, F.col(value))).alias(f"_hi{i}"))
    picked = ranked.where(needed).groupBy(*keys).agg(*aggs)
    entries = []
    for i, p in enumerate(probabilities):
        h = F.lit(float(p)) * (n - 1)
        frac = h - F.floor(h)
        interpolated = F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))
        entries.append(F.struct(F.lit(float(p)).alias(p_out), interpolated.alias(out)))
    return picked.select(*by, F.inline(F.array(*entries)))
