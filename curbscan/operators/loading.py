"""Incremental loading of feed reads into the reads warehouse.

The only state carried between loads is the per-feed high-water mark: the
latest stored read instant. A load keeps raw rows strictly after the mark,
numbers runs of equal local dates in delivery order (file, then line), gives
each row a new id above every stored id, checks required columns and appends
the batch partitioned by local date.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbscan import schemas
from curbscan.functions import time as tfn
from curbscan.operators.sequence import ordered_groups
from curbscan.settings import DEFAULT_MARK_LOCAL, FEED_A_NAME, FEED_B_NAME, LOCAL_TZ
from curbscan.sources.warehouse import VersionedTable


def default_mark(tz: str = LOCAL_TZ):
    """The mark of a feed with no stored reads, as an instant column."""
    return tfn.local_wall_to_instant(tfn.ntz_literal(DEFAULT_MARK_LOCAL), tz)


def marks(reads: DataFrame, feeds=("feed_a", "feed_b"), tz: str = LOCAL_TZ) -> DataFrame:
    """One row per feed: latest stored read instant, or the default when none."""
    spark = reads.sparkSession
    wanted = spark.createDataFrame([(f,) for f in feeds], "techno string")
    latest = (reads.filter(F.col("techno").isin(*feeds)).groupBy("techno")
              .agg(F.max("horodatage_lecture").alias("mark")))
    out = wanted.join(latest, "techno", "left").select(
        "techno", F.coalesce(F.col("mark"), default_mark(tz)).alias("mark"))
    return out.withColumn("mark_local", tfn.instant_to_local_wall(F.col("mark"), tz))


def mark_utc_wall(reads: DataFrame, techno: str = FEED_A_NAME, tz: str = LOCAL_TZ) -> str:
    """The feed's mark as UTC wall-time text, for use as a pushed-down literal."""
    row = (reads.filter(F.col("techno") == F.lit(techno))
           .agg(F.max("horodatage_lecture").alias("m"))
           .select(F.date_format(tfn.instant_to_utc_wall(F.coalesce(F.col("m"), default_mark(tz))),
                                 "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("w"))
           .first())
    return row["w"]


def max_id(df: DataFrame, column: str) -> int:
    """Largest stored id, 0 for an empty table."""
    value = df.agg(F.max(column).alias("m")).first()["m"]
    return int(value) if value is not None else 0


def number_day_runs(rows: DataFrame, index_col: str | None = None) -> DataFrame:
    """``no_jour_lecture``: runs of equal ``date_lecture`` in (src_file, src_line) order, from 1.

    Each file is numbered on its own; files are stitched within groups
    sharing ten characters of their path (the delivery date) after what all
    paths share, and those groups are then stitched in order, so no task holds
    more than one file's rows or one group's file summaries.
    """
    # Every path between the first and the last one starts with what these two share.
    ends = rows.agg(F.min("src_file"), F.max("src_file")).first()
    length = len(os.path.commonprefix([path or "" for path in ends])) + 10
    return ordered_groups(
        rows, keys=[], bucket=F.col("src_file"), order=["src_file", "src_line"],
        carry=["date_lecture"],
        starts=lambda prev, cur: ~prev["date_lecture"].eqNullSafe(cur["date_lecture"]),
        group_col="no_jour_lecture", index_col=index_col, coarse=lambda path: F.substring(path, 1, length))


def with_load_ids(rows: DataFrame, base_id: int, index_col: str = "_load_index") -> DataFrame:
    """New ids above ``base_id`` in load order (the index from ``number_day_runs``)."""
    return rows.withColumn("sk_f_lect", (F.lit(base_id) + F.col(index_col)).cast("long")).drop(index_col)


def required_nulls(df: DataFrame) -> DataFrame:
    """One row: count of rows with a NULL in any required warehouse column."""
    any_null = None
    for name in schemas.READS_REQUIRED:
        if name in df.columns:
            cond = F.col(name).isNull()
            any_null = cond if any_null is None else (any_null | cond)
    return df.agg(F.count_if(any_null).alias("rows_with_null"))


@dataclass
class LoadResult:
    """Outcome of a load: ``status`` is 'load', 'nothing new' or 'no input'.

    ``appended`` holds the stored rows when something was loaded.
    """
    status: str
    raw_rows: int
    new_rows: int
    first_new_id: int | None
    appended: DataFrame | None = None


def _append_and_record(table: VersionedTable, batch: DataFrame, techno: str, mark_text: str) -> DataFrame | None:
    """Append ``batch`` and record the feed's new mark and the largest id.

    The ids are reserved before the append, so a load stopped after it can't
    hand them out again. The batch is persisted so the statistics come from it
    rather than from another listing of the whole table; it is returned for the
    caller.
    """
    batch = batch.persist()
    done = batch.agg(F.max("sk_f_lect").alias("last"), F.date_format(
        tfn.instant_to_utc_wall(F.max("horodatage_lecture")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("mark")).first()
    if done["last"] is None:
        return None
    record_load(table, techno, mark_text, int(done["last"]))
    table.append(batch)
    record_load(table, techno, max(mark_text, done["mark"]), int(done["last"]))
    return batch


def record_initial_state(table: VersionedTable, source: DataFrame, tz: str = LOCAL_TZ) -> None:
    """Record marks and the largest id of a table just created from ``source``."""
    row = source.agg(
        F.max("sk_f_lect").alias("last"),
        F.max(F.when(F.col("techno") == F.lit(FEED_A_NAME), F.col("horodatage_lecture"))).alias("a"),
        F.max(F.when(F.col("techno") == F.lit(FEED_B_NAME), F.col("horodatage_lecture"))).alias("b"),
    ).select("last", *[F.date_format(tfn.instant_to_utc_wall(F.coalesce(F.col(c), default_mark(tz))),
                                     "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c) for c in ("a", "b")]).first()
    table.write_state("load", {"marks": {FEED_A_NAME: row["a"], FEED_B_NAME: row["b"]},
                               "max_id": int(row["last"] or 0)})


class RejectedLoad(ValueError):
    """A batch with NULL in a required column; nothing was written."""


def batch_status(raw: DataFrame, mark_wall_text: str) -> DataFrame:
    """One row: raw rows, rows after the mark and the resulting status."""
    after = F.col("TimestampUtc") > tfn.ntz_literal(mark_wall_text)
    counts = raw.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(after).alias("new_rows"))
    return counts.withColumn(
        "status",
        F.when(F.col("raw_rows") == 0, F.lit("no input"))
        .when(F.col("new_rows") == 0, F.lit("nothing new"))
        .otherwise(F.lit("load")))


def files_passing_first_row_rule(raw: DataFrame, mark_wall_text: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Files whose first row's local time is not before the mark (NULL passes).

    This is the optional whole-file skip: a file that starts before the mark
    is left out even if later rows are new.
    """
    mark_local = F.convert_timezone(F.lit("UTC"), F.lit(tz), tfn.ntz_literal(mark_wall_text))
    first = raw.groupBy("src_file").agg(F.min_by("TimestampLocal", "src_line").alias("first_local"))
    return first.filter(F.col("first_local").isNull() | (F.col("first_local") >= mark_local)).select("src_file")


def prepare_feed_a_batch(conformed: DataFrame, mark_wall_text: str, base_id: int,
                         keep_files: DataFrame | None = None) -> DataFrame:
    """Rows strictly after the mark, with day runs and ids, in warehouse columns.

    ``keep_files`` optionally restricts the batch to the listed files.
    """
    kept = conformed.filter(F.col("TimestampUtc") > tfn.ntz_literal(mark_wall_text))
    if keep_files is not None:
        kept = kept.join(keep_files, "src_file", "left_semi")
    numbered = with_load_ids(number_day_runs(kept, index_col="_load_index"), base_id)
    return numbered.select(*schemas.READS_COLUMNS)


def load_state(table: VersionedTable, techno: str, tz: str = LOCAL_TZ) -> tuple[str, int]:
    """(mark as UTC wall text, largest id) of ``table`` for feed ``techno``.

    Loads record both, so a load reads a few bytes and the newest dates instead
    of scanning the warehouse: a load stopped between its append and its record
    leaves reads newer than the recorded mark. Without a record (a new or
    replaced table) both are computed from the table once.
    """
    state, stored = table.read_state("load"), table.read()
    if state is not None and techno in state.get("marks", {}):
        mark = state["marks"][techno]
        newest = stored.filter(F.col("date_lecture") >= F.date_sub(F.lit(mark[:10]).cast("date"), 1))
        return max(mark, mark_utc_wall(newest, techno, tz)), int(state["max_id"])
    return mark_utc_wall(stored, techno, tz), max_id(stored, "sk_f_lect")


def record_load(table: VersionedTable, techno: str, mark_text: str, last_id: int) -> None:
    """Record the feed's new mark and the largest id after a committed append."""
    state = table.read_state("load") or {"marks": {}}
    state["marks"][techno] = mark_text
    state["max_id"] = max(int(state.get("max_id", 0)), last_id)
    table.write_state("load", state)


def load_feed_a(raw: DataFrame, conformed: DataFrame, table: VersionedTable, tz: str = LOCAL_TZ,
                first_row_rule: bool = False) -> LoadResult:
    """Append feed A reads after the feed's mark to ``table``.

    The mark and the largest id are taken from the table before the raw rows
    are read. A second run finds nothing new, so reruns add no rows; a run
    stopped before its commit leaves nothing behind. ``first_row_rule`` also
    skips whole files that start before the mark.
    """
    mark_text, base_id = load_state(table, FEED_A_NAME, tz)
    status = batch_status(raw, mark_text).first()
    result = LoadResult(status["status"], status["raw_rows"], status["new_rows"], None)
    if result.status != "load":
        return result
    keep = files_passing_first_row_rule(raw, mark_text, tz) if first_row_rule else None
    batch = prepare_feed_a_batch(conformed, mark_text, base_id, keep)
    bad = required_nulls(conformed.filter(F.col("TimestampUtc") > tfn.ntz_literal(mark_text))
                         ).first()["rows_with_null"]
    if bad:
        raise RejectedLoad(f"{bad} feed A rows have NULL in a required column")
    result.appended = _append_and_record(table, batch, FEED_A_NAME, mark_text)
    result.first_new_id = base_id + 1
    return result


def prepare_feed_b_batch(conformed: DataFrame, base_id: int) -> DataFrame:
    """Feed B rows with time and plate, with day runs and ids."""
    kept = conformed.filter(F.col("horodatage_lecture").isNotNull() & F.col("plaque").isNotNull())
    numbered = with_load_ids(number_day_runs(kept, index_col="_load_index"), base_id)
    return numbered.select(*schemas.READS_COLUMNS)


def feed_b_quarantine(conformed: DataFrame) -> DataFrame:
    """Feed B rows that cannot be stored: NULL time or NULL plate."""
    return conformed.filter(F.col("horodatage_lecture").isNull() | F.col("plaque").isNull())


def load_feed_b(conformed: DataFrame, table: VersionedTable, quarantine_path: str) -> DataFrame | None:
    """Append every storable feed B row to ``table``; quarantine the rest.

    Returns the stored rows, or None when nothing was stored. The append
    commits as one job, so a stopped run leaves no partial batch.
    """
    mark_text, base_id = load_state(table, FEED_B_NAME)
    feed_b_quarantine(conformed).write.mode("errorifexists").parquet(quarantine_path)
    return _append_and_record(table, prepare_feed_b_batch(conformed, base_id), FEED_B_NAME, mark_text)
