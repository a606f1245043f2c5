"""The command-line entry lists and runs jobs."""

import os

from dossier.__main__ import available_jobs, main


def test_list_and_run(capsys, spark, data_root, tmp_path):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "missing_reports" in listed and "_t" not in listed and len(listed) == len(available_jobs())
    out = str(tmp_path / "top")
    assert main(["top_contributors", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
