"""The command line and the shared-folder helpers."""

from periodica import __main__ as cli
from periodica.session import new_work_dir, shared_dir


def test_list_names_every_job(capsys):
    cli.main(["--list"])
    out = capsys.readouterr().out
    assert "report_best_year" in out and "stream_land_files" in out


def test_job_prints_rows(spark, sf0001, capsys):
    cli.main(["report_best_year", "--tables", sf0001, "--rows", "2"])
    assert "best_year" in capsys.readouterr().out


def test_work_dirs_are_fresh_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
