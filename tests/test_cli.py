"""The command line runs a job and stores its rows."""

from __future__ import annotations

import os

from memberlens.plans import cli


def test_cli_runs_a_job(spark, small_dir, scratch):
    out = os.path.join(scratch, "terms")
    cli.main(["hot_search_terms", "--source", small_dir, "--output", out])
    rows = spark.read.parquet(out).collect()
    assert [r.rank for r in sorted(rows)] == list(range(1, len(rows) + 1))
    cli.main(["week_over_week", "--source", small_dir, "--as-of", "2019-11-30", "--output", out])
    assert spark.read.parquet(out).count() == 14
