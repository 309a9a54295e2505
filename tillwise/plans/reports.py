"""Registry of built-in reports, keyed by name, for the CLI."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.credit import queries as credit
from tillwise.plans.customers import queries as customers
from tillwise.plans.digits import queries as digits
from tillwise.plans.retention import queries as retention
from tillwise.plans.scores import queries as scores
from tillwise.plans.survey import queries as survey
from tillwise.sources.store import publish

REPORTS = {
    report.__name__: report
    for module in (retention, customers, credit, scores, survey, digits)
    for report in module.REPORTS
}


def run_report(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a report and write it to `<output>/<name>/result`, with any auxiliary tables in `<output>/<name>/tables`."""
    report = REPORTS[name]
    report_kwargs = (
        {"folder": f"{output}/{name}/tables"}
        if "folder" in inspect.signature(report).parameters
        else {}
    )
    return publish(report(spark, data_dir, **report_kwargs), f"{output}/{name}/result")
