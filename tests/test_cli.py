"""Tests for the command-line interface."""

import inspect
from pathlib import Path

import pytest

from nextbuy.cli import find_jobs, main
from nextbuy.sources.outputs import load
from tests.support import to_records


def test_job_accepts_options_and_saves_result(spark, odd_dir, tmp_path, capsys):
    main(["top_viewed_items", odd_dir, "--save", str(tmp_path), "k=2"])
    assert {row["rank"] for row in to_records(load(spark, str(tmp_path)))} == {1, 2}
    assert "item_id" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("argv", "complaint"),
    [
        (["nothing"], "no job 'nothing'"),
        (["prepare_dataset", "raw"], "prepare_dataset RAW_DIR OUT_DIR [force=...]"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, argv, complaint):
    with pytest.raises(SystemExit):
        main(argv)
    assert complaint in capsys.readouterr().err


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and inspect.getdoc(job) for name, job in find_jobs().items()
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in find_jobs() if f"`{name}`" not in readme] == []
