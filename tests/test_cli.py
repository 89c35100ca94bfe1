"""Tests for CLI job execution and exit codes."""

import pytest

from cohortlens import cli
from tests.support import collect_sorted

pytestmark = pytest.mark.usefixtures("spark")


def test_applies_setting_overrides_and_saves_full_result(spark, odd_data, tmp_path):
    out_path = str(tmp_path / "split")
    cli.main(
        [
            "holdout_split",
            "--data",
            odd_data,
            "--set",
            "test_share=0.8",
            "--save",
            out_path,
        ]
    )
    assert collect_sorted(spark.read.parquet(out_path).groupBy("split").count()) == [
        ("test", 4),
        ("train", 1),
    ]


@pytest.mark.parametrize(
    "arguments, status", [(["--help"], 0), (["full_study", "--set", "trees=3"], 2)]
)
def test_prints_usage_on_help_or_invalid_setting(arguments, status, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == status
    assert "full_study" in "".join(capsys.readouterr())
