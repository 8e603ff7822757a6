"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from millrace import cli
from millrace.session import temporary_settings
from tests.odd_tables import HEADER, line
from tests.support import write_files


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command in the test Spark session and return its stdout."""

    def run_command(*args):
        cli.run(spark, cli.build_parser().parse_args(args))
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("subject", cli.JOBS)
def test_help_lists_all_jobs_and_queries(capsys, subject):
    for prefix, functions in {
        (): cli.JOBS[subject],
        ("query",): cli.get_queries(subject),
    }.items():
        with pytest.raises(SystemExit, match="0"):
            cli.main([*prefix, subject, "--help"])
        help_text = capsys.readouterr().out
        assert all(
            function.__name__.replace("_", "-") in help_text for function in functions
        )


@pytest.mark.parametrize("subject", cli.JOBS)
def test_all_jobs_and_queries_are_documented(subject):
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    section = guide.partition(f"\n## {subject}\n")[2].partition("\n## ")[0]
    for function in (*cli.JOBS[subject], *cli.get_queries(subject)):
        assert f"`{function.__name__.replace('_', '-')}`" in section


def test_job_uses_path_arguments(run, tmp_path):
    files = {
        "facts.csv": f"{HEADER}\n{line(code_naf='01')}",
        "codes.csv": "code;note\n01;Farming",
    }
    root = write_files(tmp_path, files)
    path_args = [f"--consumption={root}/facts.csv", f"--activities={root}/codes.csv"]
    assert "Farming" in run(
        "consumption", "join-files", *path_args, f"--target={root}/joined"
    )


def test_jdbc_job_reads_url_from_session_config(spark, replay, run, tmp_path):
    source = write_files(
        tmp_path, {"p": "name,distance,stellar_magnitude,planet_type\nA,1,2,x"}
    )
    command = ("planets", "import-csv", f"--source={source}", "--table=t")
    with pytest.raises(SystemExit, match="jdbc.url"):
        run(*command)
    with temporary_settings(spark, {"spark.millrace.jdbc.url": replay.database.url}):
        assert run(*command) == "1\n"
