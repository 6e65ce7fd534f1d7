import pytest

from loanloom.__main__ import main
from loanloom.jobs import get_all_jobs


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_job_accepts_options_and_show_prints_output_table(
    spark, awkward_folder, output, capsys
):
    assert (
        main(
            [
                "compact_table",
                awkward_folder,
                "--output-dir",
                output,
                "--table",
                "bureau",
            ]
        )
        == 0
    )
    capsys.readouterr()
    assert main(["show", output, "--table", "bureau", "--rows", "2"]) == 0
    assert "credit_currency" in capsys.readouterr().out


def test_missing_input_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert main(["class_balance", str(tmp_path)]) == 1
    assert "no table application_train" in capsys.readouterr().err
