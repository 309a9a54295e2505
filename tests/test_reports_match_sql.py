"""Check that every report with a SQL equivalent returns the same rows in Spark and DuckDB."""

import importlib
import inspect
import pkgutil
from collections.abc import Iterator

import pytest

from tests.support import assert_matches_sql
from tillwise import plans


def iter_report_sql_pairs() -> Iterator:
    """Yield each report with the SQL constant named after it, from its own module or the sibling `sql` module."""
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith(".queries") or ".cookbook." in module_info.name:
            module, sql_module = map(
                importlib.import_module,
                (module_info.name, module_info.name.replace(".queries", ".sql")),
            )
            for name, report in inspect.getmembers(module, inspect.isfunction):
                if report.__module__ == module_info.name and hasattr(
                    sql_module, name.upper()
                ):
                    yield pytest.param(
                        report, getattr(sql_module, name.upper()), id=name
                    )


REPORTS = list(iter_report_sql_pairs())


def test_reports_are_discovered():
    assert len(REPORTS) > 100


@pytest.mark.parametrize(("report", "sql"), REPORTS)
def test_report_matches_sql_without_cross_join(spark, data_dir, report, sql):
    result_df = report(spark, data_dir)
    assert_matches_sql(result_df, sql, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
