"""Every report with reference SQL beside its code matches DuckDB on the same tables."""

from __future__ import annotations

import importlib
from importlib import resources

import pytest

from tests.oracle import compare, duckdb_rows

PACKAGES = (
    "millwright.plans.executive",
    "millwright.plans.production",
    "millwright.plans.machines",
    "millwright.plans.inventory",
    "millwright.plans.procurement",
    "millwright.plans.customers",
    "millwright.plans.reliability",
    "millwright.plans.flow",
    "millwright.plans.etl",
    "millwright.plans.ml",
    "millwright.plans.stewardship",
    "millwright.streaming",
)


def _cases():
    for package in PACKAGES:
        for entry in sorted(resources.files(package).iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                yield package, entry.name[: -len(".sql")]


CASES = list(_cases())


@pytest.mark.parametrize("folder", ["medium", "odd"])
@pytest.mark.parametrize("package,name", CASES, ids=[n for _, n in CASES])
def test_report_matches_reference_sql(spark, medium_dir, odd_dir, folder, package, name):
    data_dir = medium_dir if folder == "medium" else odd_dir
    module = importlib.import_module(package)
    job = getattr(module, f"run_{name}")
    sql = resources.files(package).joinpath(f"{name}.sql").read_text()
    result = job(spark, data_dir)
    names, expected = duckdb_rows(data_dir, sql)
    assert result.columns == names
    problems = compare([tuple(r) for r in result.collect()], expected)
    assert not problems, problems
