"""The command line lists the reports and runs one over a folder."""

from __future__ import annotations

import tempfile

from clubops.__main__ import available, main


def test_lists_every_report(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"member_roster", "checkout", "stream_checkins", "live_dashboard"} <= set(names)
    assert set(names) == set(available())


def test_runs_and_writes_a_report(spark, sf0001, capsys):
    assert main(["members_by_segment", sf0001, "--rows", "2"]) == 0
    assert "proximo-vencer" in capsys.readouterr().out
    out = f"{tempfile.mkdtemp(prefix='cli-')}/stats"
    assert main(["inventory_stats", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
