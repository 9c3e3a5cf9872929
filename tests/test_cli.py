from pathlib import Path

import pytest

from tallyhouse.catalog import get_all_jobs
from tallyhouse.cli import main
from tallyhouse.plans.access.tables import ACCESS_LOG
from tallyhouse.plans.staff.tables import EMPLOYEES
from tests.support import collect_tuples

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_report_accepts_options_and_is_published_under_job_name(inputs, output, capsys):
    inputs.add_values(EMPLOYEES, "emp_id salary hire_date", (1, 100, "2020-06-01"))
    path_args = ["--input", inputs.path, "--output", output.path]
    assert (
        main(
            [
                "employee_pay_tenure",
                *path_args,
                "--as-of",
                "2030-06-01",
                "--raise-by",
                "0.5",
            ]
        )
        == 0
    )
    assert collect_tuples(
        output.read("employee_pay_tenure"), "annual_raise", "years_with_company"
    ) == [(600, 10)]
    assert "years_with_company" in capsys.readouterr().out


def test_streaming_job_accepts_files_per_batch_option(inputs, output):
    for seq in (1, 2):
        inputs.add_values(
            ACCESS_LOG,
            "seq action role_name granted_role",
            (seq, "grant_role", "ana", "team"),
        )
    path_args = ["--input", inputs.path, "--output", output.path]
    assert main(["stream_role_memberships", *path_args, "--files-per-batch", "1"]) == 0
    assert output.current().number == 2


def test_missing_table_and_invalid_option_are_reported(inputs, capsys):
    assert main(["salary_totals", "--input", inputs.path]) == 1
    assert "employees.parquet" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["salary_raise_update", "--input", inputs.path, "--raise-by", "ten"])
    assert "'ten' is no number" in capsys.readouterr().err


def test_constraint_violation_exits_nonzero_and_reports_reason(inputs, output, capsys):
    inputs.add(EMPLOYEES)
    inputs.stage("it_employees", {"emp_id": 1, "dept_id": 5})
    assert (
        main(
            [
                "it_view_checked_insert",
                "--input",
                inputs.path,
                "--output",
                output.path,
                "--strict",
            ]
        )
        == 1
    )
    assert "check_option" in capsys.readouterr().err
