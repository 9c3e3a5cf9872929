"""Run every job on generated and empty tables, checking that results match the reference SQL and that plans scale."""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.catalog import get_all_jobs, get_reference_sql
from tests.support import collect_multiset, get_physical_plan, run_sql, collect_tuples

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
CASES = [(name, "generated") for name in JOBS_WITH_SQL] + [
    (name, "empty") for name in JOBS
]

# Leading sort columns for the jobs that return ordered results.
SORT_KEYS = {
    "workload_salary_rank": ["department", "dept_salary_rank"],
    "department_staff_projects": ["dept_name", "emp_name"],
    "well_paid_departments": ["employee_count"],
    "department_headcounts": ["employee_count", "dept_id"],
}


class JobRun(NamedTuple):
    columns: list[str]
    rows: list[tuple]
    plans: str


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    """Return input directories for the generated tables and for empty tables with the same schemas.

    The generated dataset with extra nulls and duplicates is preferred when it exists.
    """
    empty_dir = tmp_path_factory.mktemp("empty")
    for path in (data_dir / "sf0.001").glob("*.parquet"):
        pq.write_table(
            pq.ParquetDataset(path).schema.empty_table(), empty_dir / path.name
        )
    edge_case_dir = data_dir / "odd"
    return {
        "generated": edge_case_dir if edge_case_dir.exists() else data_dir / "sf0.01",
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected jobs in a thread pool, since on tables this small each job spends most of its time waiting."""
    plans_by_session = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans_by_session[writer._spark].append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def run_job(name, dataset):
        session = spark.newSession()
        result_df = JOBS[name](session, str(folders[dataset]))
        return JobRun(
            result_df.columns,
            collect_tuples(result_df),
            "\n".join([*plans_by_session[session], get_physical_plan(result_df)]),
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = dict.fromkeys(
        (case["name"], case.get("tables", "generated")) for case in selected_params
    )
    pool = ThreadPoolExecutor(4)
    with mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_physical_plans_avoid_unscalable_operators(runs, name):
    plans = runs[name, "generated"].result().plans
    assert "FileScan parquet" in plans
    assert not re.findall(
        r"CartesianProduct|NestedLoopJoin|BatchEvalPython|FlatMapGroupsIn", plans
    )
    assert not re.findall(
        r"Window .*\n.*Sort .*\n(?:.*(?:Stage|Read).*\n)*.*Exchange SinglePartition",
        plans,
    )


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_result_matches_reference_sql(runs, folders, name, tables):
    columns, rows, _ = runs[name, tables].result()
    if name not in JOBS_WITH_SQL:
        assert rows == []
        return
    expected_columns, expected_rows = run_sql(get_reference_sql(name), folders[tables])
    assert columns == expected_columns
    assert collect_multiset(rows) == collect_multiset(expected_rows)
    assert rows or tables == "empty"
    for column_index in map(columns.index, SORT_KEYS.get(name, [])):
        assert [row[column_index] for row in rows] == [
            row[column_index] for row in expected_rows
        ]
