import pandas as pd
import pytest

from returnlens import cli
from tests.tables import SETTINGS


def test_runs_job_with_options_and_writes_result(spark, small_data, tmp_path, capsys):
    options = [
        "--seed",
        "1",
        "--output-dir",
        str(tmp_path / "out"),
        "--result-dir",
        str(tmp_path / "result"),
    ]
    cli.main(["stratified_split", small_data, *options])
    assert "transaction_id" in capsys.readouterr().out
    assert set(pd.read_parquet(tmp_path / "result").split) == {"train", "test"}
    assert (tmp_path / "out/split_sizes").exists()
