"""The command line lists jobs and runs one on a folder of tables."""

from __future__ import annotations

import os

from filingdesk import __main__ as cli


def test_lists_every_catalog_job(capsys):
    assert cli.main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"top_form_types", "run_checks", "load_index", "stream_form_counts"} <= listed
    assert all(cli.jobs()[name].__doc__ for name in listed)


def test_runs_a_job_to_parquet(spark, data_dir, scratch):
    out = os.path.join(scratch, "top")
    assert cli.main(["top_form_types", f"{data_dir}/sf0.001", "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 10
