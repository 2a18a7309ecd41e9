import pytest

from cohortkit import cli
from cohortkit.jobs import JOBS
from tests.support import assert_same_rows, run_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


@pytest.mark.parametrize("arguments", [[], *([name] for name in JOBS)], ids=" ".join)
def test_every_command_has_help(capsys, arguments):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*arguments, "--help"])
    assert "usage: cohortkit" in capsys.readouterr().out


def test_command_reads_output_of_previous_command(tmp_path, capsys):
    cohort_dir = str(tmp_path / "cohort")
    result_path = str(tmp_path / "ages.parquet")
    assert (
        cli.main(
            [
                "write_synthetic_cohort",
                "--size",
                "30",
                "--output-dir",
                cohort_dir,
                "--show",
                "0",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "age_histogram",
                "--input-dir",
                cohort_dir,
                "--width",
                "100",
                "--save-result",
                result_path,
            ]
        )
        == 0
    )
    assert "n_patients" in capsys.readouterr().out
    assert_same_rows(
        run_sql(
            tmp_path, "SELECT bin_end, sum(n_patients)::BIGINT FROM ages GROUP BY ALL"
        ),
        [(100, 30)],
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["stratified_split", "--test-size", "1"], "test_size must be"),
        (["forest_patient_scores", "--max-depth", "0"], "max_depth must be"),
        (["one_hot_encode", "--strict"], "no training row"),
    ],
)
def test_validation_errors_are_reported_without_traceback(
    awkward_dir, capsys, arguments, message
):
    assert cli.main([*arguments, "--input-dir", awkward_dir]) == 1
    assert message in capsys.readouterr().err
