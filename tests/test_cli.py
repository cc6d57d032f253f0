"""The command-line runner writes a query's result as Parquet."""

import os

from cohortflow.__main__ import main


def test_jobs_on_a_lasting_store_go_on_where_the_last_run_ended(data_root, tmp_path, capsys):
    def run(job):
        main([job, os.path.join(data_root, "sf0.001"), "--store", str(tmp_path / "state"), "--as-of", "2026-01-20"])
        lines = capsys.readouterr().out.splitlines()
        return {name: int(rows) for name, rows in (line.removeprefix(f"{job}: ").split(" ") for line in lines)}

    assert run("seed_required_seminars")["appended"] > 0
    assert run("seed_required_seminars") == {"appended": 0}
    swept = run("release_seminar_holds")
    assert swept["released"] > 0
    assert run("release_seminar_holds") == {"released": 0, "retained": swept["retained"]}
