"""Print a Markdown list of all jobs, generated from their docstrings."""

from __future__ import annotations

import inspect
from importlib import import_module

from tallyhouse.catalog import (
    JOB_PACKAGES,
    get_all_jobs,
    options,
    get_job_summary,
    writes_tables,
)


def render_job_list() -> str:
    lines = [
        "# Jobs",
        "",
        "Made by `python -m tallyhouse.manual`. `python -m tallyhouse JOB --help` tells more.",
    ]
    for package in JOB_PACKAGES:
        description = inspect.getdoc(import_module(package)).splitlines()[0]
        lines += [
            "",
            f"## `{package}`",
            "",
            description,
            "",
            "| Job | What it does | Writes tables | Options |",
        ]
        lines.append("| --- | --- | --- | --- |")
        lines += [
            f"| `{name}` | {get_job_summary(job)} | {'yes' if writes_tables(job) else ''} | {', '.join(options(job))} |"
            for name, job in get_all_jobs().items()
            if job.__module__.startswith(package)
        ]
    return "\n".join(lines)


if __name__ == "__main__":
    print(render_job_list())
