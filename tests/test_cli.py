"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from escale.cli import discover_jobs, main


def test_save_option_writes_result_to_parquet(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "stratified_folds",
                small_dir,
                "--n-folds",
                "4",
                "--save",
                str(tmp_path / "folds"),
            ]
        )
        == 0
    )
    assert set(pq.read_table(tmp_path / "folds")["fold"].to_pylist()) == {0, 1, 2, 3}


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["clean_trips"], "no table trips"),
        (["stream_dedupe_requests"], "no table scoring_requests"),
    ],
)
def test_missing_input_is_reported_without_traceback(
    spark, tmp_path, capsys, arguments, message
):
    assert main([*arguments, str(tmp_path)]) == 1
    assert message in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())
