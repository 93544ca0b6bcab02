import pandas as pd
import pytest
from tests.support.limits import settings
from wattloom.catalog import jobs
from wattloom.cli import build_parser, main


def test_cli_options_match_job_parameters():
    args = build_parser().parse_args(
        ["tune_ridge_penalty", "in", "--penalties", "1", "1e3", "--output-dir", "out"]
    )
    assert (args.input_dir, args.penalties, args.output_dir) == (
        "in",
        [1.0, 1000.0],
        "out",
    )


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in jobs())


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["meter_outages", str(tmp_path)]) == 1
    assert "input readings is missing" in capsys.readouterr().err


def test_missing_model_exits_with_error_message(spark, tmp_path, capsys):
    assert (
        main(["score_saved_model", str(tmp_path), "--model-dir", f"{tmp_path}/none"])
        == 1
    )
    assert "none/regressor.json does not exist" in capsys.readouterr().err
