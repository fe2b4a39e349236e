"""Loading a folder of delivered files."""

import csv
import datetime as dt
import io
import os
from zoneinfo import ZoneInfo

import pytest

from curbscan.operators import loading
from curbscan.plans import feeds
from curbscan.sources import feeds as sources
from curbscan.sources.tables import read_table
from curbscan.sources.warehouse import reads_table


def test_folder_outcomes_equal_a_plain_reading(spark, sf0001, tmp_path):
    folder, want, start = tmp_path / "in", {}, "2024-12-05 12:00:00"
    (folder / "deeper").mkdir(parents=True)
    local = dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("America/Montreal")).replace(tzinfo=None)
    for r in read_table(spark, sf0001, "feed_a_files").collect():
        (folder / r.src_file).write_text(r.body, encoding="utf-8", newline="")
        rows = list(csv.DictReader(io.StringIO(r.body, newline="")))
        if not rows:
            want[r.src_file] = ("empty", 0)
        elif rows[0]["TimestampLocal"] and dt.datetime.fromisoformat(rows[0]["TimestampLocal"]) < local:
            want[r.src_file] = ("skipped", 0)
        else:
            want[r.src_file] = ("read", sum(row["TimestampUtc"] > start for row in rows))
    (folder / "notes.txt").write_text("TimestampUtc\nbad\n")
    (folder / "deeper" / "more.csv").write_text("TimestampUtc\nbad\n")
    table = reads_table(spark, str(tmp_path / "reads"))
    table.create()
    loading.record_load(table, "feed_a", start, 7)
    got = {r.src_file: (r.outcome, r.appended) for r in feeds.load_feed_a_folder(table, str(folder)).collect()}
    assert got == want and {"empty", "skipped", "read"} == {o for o, _ in want.values()}
    stored = table.read().count()
    assert stored == sum(n for _, n in want.values()) > 0
    again = feeds.load_feed_a_folder(table, str(folder)).collect()
    assert sum(r.appended for r in again) == 0 and table.read().count() == stored


@pytest.mark.parametrize("text, start", [
    ("", ""), ("a,b\n", "a,b\n"), ("a,b\r\n1,2", "a,b\r\n1,2"), ("a,b\r\n\r\n1,2\r\n3,4\r\n" + "x" * 100, "a,b\r\n1,2\r")])
def test_only_the_start_of_a_file_is_read(tmp_path, text, start):
    path = os.path.join(tmp_path, "f é.csv")
    with open(path, "w", newline="") as f:
        f.write(text)
    assert sources._first_lines("file:" + path, block=8) == start
