"""The rows sent to the desk database turn its tables into those after the log."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from clubops.operators.changes import Change
from clubops.plans.request_replay import replay_requests
from clubops.plans.sync import WITHOUT_ID, row_changes, sync_changes
from clubops.sources import STORED_TABLES, load_tables


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sent_rows_lead_to_the_replayed_tables(spark, data_root, folder):
    t = load_tables(spark, f"{data_root}/{folder}", (*STORED_TABLES, "requests", "followups"))
    log = t["requests"].unionByName(t["followups"], allowMissingColumns=True)
    target = f"{tempfile.mkdtemp(prefix='sync-')}/changes"
    counts = {r.table_name: tuple(r)[1:] for r in sync_changes(t, log, target).collect()}
    changes = replay_requests(t, log).changes
    assert list(counts) == list(STORED_TABLES)
    for name in STORED_TABLES:
        old = rows(t[name])
        new = rows(changes[name].apply(t[name])) if name in changes else old
        gone, come = old - new, new - old
        both = set() if name in WITHOUT_ID else {r[0] for r in gone} & {r[0] for r in come}
        assert counts[name] == (come.total() - len(both), len(both), gone.total() - len(both)), name
        sent = spark.read.parquet(f"{target}/{name}_upserts")
        assert rows(sent.drop("op")) == come
        assert rows(spark.read.parquet(f"{target}/{name}_deletes")) == Counter({r: n for r, n in gone.items() if r[0] not in both})


def test_rows_that_end_as_they_began_and_repeated_rows(spark):
    frame = lambda values: spark.createDataFrame(values, "id long, note string")
    table = frame([(1, None), (2, "a"), (3, "b"), (3, "b"), (4, "c")])
    change = Change(frame([(1, None), (2, "z"), (3, "b"), (5, "n"), (5, "n")]), frame([(1, ""), (2, ""), (3, ""), (4, "")]).select("id").distinct())
    assert rows(row_changes(table, change, has_id=False)) == {
        ("delete", 2, "a"): 1, ("insert", 2, "z"): 1, ("delete", 3, "b"): 1, ("delete", 4, "c"): 1, ("insert", 5, "n"): 2,
    }
    single = table.dropDuplicates()
    assert rows(row_changes(single, change)) == {("update", 2, "z"): 1, ("delete", 4, "c"): 1, ("insert", 5, "n"): 1}
