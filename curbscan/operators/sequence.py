"""Order-dependent numbering that stays distributed.

Run numbers, lap numbers and load-order ids all need "look at the previous
row in order". A single window over a whole key sends that key to one task,
so these operators split each key into ordered *buckets* (a file, an hour, a
hash bucket), number rows inside each bucket with a bucket-local window, and
then stitch buckets together from a one-row-per-bucket summary: the summary
carries each bucket's first and last row, so the boundary between two buckets
is decided exactly as if the rows were adjacent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

StartRule = Callable[[dict[str, Column], dict[str, Column]], Column]


def ordered_groups(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str],
                   carry: Sequence[str], starts: StartRule, group_col: str,
                   index_col: str | None = None, coarse: Callable[[Column], Column] | None = None) -> DataFrame:
    """Number groups of consecutive rows within ``keys`` in ``order``.

    ``bucket`` must be non-decreasing along ``order`` (e.g. the file of a row
    ordered by file then line, or the hour of a timestamp). ``starts(prev,
    cur)`` receives the ``carry`` columns of the previous and current row and
    returns true when the current row starts a new group. The first row of
    every key starts group 1. ``index_col`` optionally receives the 1-based row
    position within the key.

    ``coarse`` maps a bucket to a coarser bucket that never contradicts the
    bucket order (for example a fixed-length prefix of a file path). Buckets are then stitched inside each
    coarse bucket first and only one row per coarse bucket is ordered per key,
    so not even the per-bucket summary passes through one task.
    """
    keys = list(keys)
    b = "_bkt"
    # NULL keys form their own group. Structs with equal fields are equal even if these are NULL, so
    # the join below needs no null-safe comparison and finds the rows dealt and sorted as the window
    # left them. The hash makes most comparisons of that sort cheap.
    group = ["_hash", "_key"]

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_key", F.struct(*keys, b)).withColumn("_hash", F.xxhash64("_key"))

    rows = grouped(df.withColumn(b, bucket))
    w_in = Window.partitionBy(*group).orderBy(*order)
    w_run = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = {c: F.lag(F.col(c)).over(w_in) for c in carry}
    cur = {c: F.col(c) for c in carry}
    rows = rows.withColumn("_rn", F.row_number().over(w_in))
    rows = rows.withColumn(
        "_st", F.when(F.col("_rn") == 1, F.lit(0)).otherwise(starts(prev, cur).cast("int")))
    rows = rows.withColumn("_cst", F.sum("_st").over(w_run))

    def only(row: Column, name: str) -> Column:
        # The one row's values, column by column: plain numbers then need no sorted aggregation.
        return F.max(F.when(row, F.col(name)))

    ends = {"_first": F.col("_rn") == 1, "_last": F.col("_end")}
    summary = rows.withColumn("_end", F.lead(F.lit(1)).over(w_in).isNull()).groupBy(*group).agg(
        F.sum("_st").alias("_inner"), F.count(F.lit(1)).alias("_n"),
        *[only(row, c).alias(f"{end}_{n}") for end, row in ends.items() for n, c in enumerate(carry)])
    summary = summary.select("_key.*", "_inner", "_n", *[
        F.struct(*[F.col(f"{end}_{n}").alias(c) for n, c in enumerate(carry)] or [F.lit(0).alias("_")]).alias(end) for end in ends])
    summary = grouped(_stitch(summary, keys, b, carry, starts, coarse)).select(*group, "_fst", "_goff", "_roff")
    out = rows.join(summary, group).select(*rows.columns, "_fst", "_goff", "_roff").drop(*group)
    out = out.withColumn(group_col, (F.col("_goff") + F.col("_fst") + F.col("_cst")).cast("int"))
    if index_col:
        out = out.withColumn(index_col, F.col("_roff") + F.col("_rn"))
    return out.drop(b, "_rn", "_st", "_cst", "_fst", "_goff", "_roff")


def _window(keys: list[str], *extra: str) -> Window:
    parts = [*keys, *extra]
    return Window.partitionBy(*parts) if parts else Window.partitionBy(F.lit(0))


def _stitch(summary: DataFrame, keys: list[str], b: str, carry: Sequence[str], starts: StartRule,
            coarse: Callable[[Column], Column] | None) -> DataFrame:
    """Per bucket: _fst (does its first row start a group), _goff (groups before it),
    _roff (rows before it)."""
    if coarse is None:
        w_b = _window(keys).orderBy(b)
        w_before = w_b.rowsBetween(Window.unboundedPreceding, -1)
        prev_last = {c: F.lag(F.col("_last")[c]).over(w_b) for c in carry}
        first = {c: F.col("_first")[c] for c in carry}
        out = summary.withColumn("_fst", F.when(F.row_number().over(w_b) == 1, F.lit(1)).otherwise(
            starts(prev_last, first).cast("int")))
        out = out.withColumn("_goff", F.coalesce(F.sum(F.col("_fst") + F.col("_inner")).over(w_before), F.lit(0)))
        return out.withColumn("_roff", F.coalesce(F.sum("_n").over(w_before), F.lit(0)))
    # Level one: buckets inside their coarse bucket; a coarse bucket's first
    # bucket cannot be decided yet and counts 0 for now.
    c = "_cbk"
    s = summary.withColumn(c, coarse(F.col(b)))
    w_c = _window(keys, c).orderBy(b)
    w_cb = w_c.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = {k: F.lag(F.col("_last")[k]).over(w_c) for k in carry}
    first = {k: F.col("_first")[k] for k in carry}
    s = s.withColumn("_lead", F.row_number().over(w_c) == 1)
    s = s.withColumn("_lfst", F.when(F.col("_lead"), F.lit(0)).otherwise(starts(prev_last, first).cast("int")))
    s = s.withColumn("_v", F.col("_lfst") + F.col("_inner"))
    s = s.withColumn("_gA", F.coalesce(F.sum("_v").over(w_cb), F.lit(0)))
    s = s.withColumn("_rA", F.coalesce(F.sum("_n").over(w_cb), F.lit(0)))
    # Level two: one row per coarse bucket, ordered within the keys.
    order_b = F.col(b)
    cs = s.groupBy(*keys, c).agg(
        F.min_by("_first", order_b).alias("_cfirst"), F.max_by("_last", order_b).alias("_clast"),
        F.sum("_v").alias("_V"), F.sum("_n").alias("_N"))
    w_k = _window(keys).orderBy(c)
    w_kb = w_k.rowsBetween(Window.unboundedPreceding, -1)
    prev_c = {k: F.lag(F.col("_clast")[k]).over(w_k) for k in carry}
    first_c = {k: F.col("_cfirst")[k] for k in carry}
    cs = cs.withColumn("_cfst", F.when(F.row_number().over(w_k) == 1, F.lit(1)).otherwise(
        starts(prev_c, first_c).cast("int")))
    cs = cs.withColumn("_cg", F.coalesce(F.sum(F.col("_cfst") + F.col("_V")).over(w_kb), F.lit(0)))
    cs = cs.withColumn("_cr", F.coalesce(F.sum("_N").over(w_kb), F.lit(0)))
    cs = cs.select(*[F.col(k).alias(f"_ck{n}") for n, k in enumerate([*keys, c])], "_cfst", "_cg", "_cr")
    cond = [F.col(k).eqNullSafe(F.col(f"_ck{n}")) for n, k in enumerate([*keys, c])]
    s = s.join(cs, cond, "inner")
    s = s.withColumn("_fst", F.when(F.col("_lead"), F.col("_cfst")).otherwise(F.col("_lfst")))
    s = s.withColumn("_goff", F.col("_cg") + F.col("_gA") + F.when(F.col("_lead"), F.lit(0)).otherwise(F.col("_cfst")))
    s = s.withColumn("_roff", F.col("_cr") + F.col("_rA"))
    return s


def dense_index(df: DataFrame, order: Sequence[str], bucket: Column, index_col: str,
                keys: Sequence[str] = ()) -> DataFrame:
    """1-based position of each row in ``order`` within ``keys``, computed per bucket."""
    return ordered_groups(df, keys, bucket, order, carry=[], starts=lambda p, c: F.lit(True),
                          group_col="_grp_unused", index_col=index_col).drop("_grp_unused")


def hash_bucket(cols: Sequence[str], buckets: int) -> Column:
    """A stable hash bucket, for ids whose order does not matter but must be dense."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets))
