"""Run one of the bank's jobs, reports or streams. Each stores its tables under the output folder."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.aggregates import MEDIAN, Aggregate
from tillwise.operators.scaling import ScalingMethod
from tillwise.plans.credit.job import run_credit_job, run_scoring_job
from tillwise.plans.digits.job import run_digit_job
from tillwise.plans.reports import REPORTS, run_report
from tillwise.plans.retention.cohorts import StudyConfig
from tillwise.plans.retention.job import run_retention_job
from tillwise.plans.survey.job import run_assignment_job, run_segmentation_job
from tillwise.runtime import build_session
from tillwise.streaming.jobs import STREAMING_JOBS, run_stream

AGGREGATES = {"sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max, "median": MEDIAN}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Omitted options fall back to the job function's defaults."""
    parser = argparse.ArgumentParser(prog="tillwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        handler: Callable,
        summary: str,
        choices: Mapping[str, Callable] | None = None,
        **inputs: str,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name",
                choices=choices,
                metavar="name",
                help="one of those listed below",
            )
            subparser.epilog = "\n".join(
                f"{choice}\n    {function.__doc__}"
                for choice, function in choices.items()
            )
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        for argument, help_text in {
            **inputs,
            "output": "folder for the resulting tables",
        }.items():
            subparser.add_argument(argument, help=help_text)
        return subparser

    retention = add_command(
        "retention",
        _run_retention,
        "share of customers still active N months after joining",
        accounts_table="catalog table of accounts",
        closures_table="catalog table of closures",
        population_file="semicolon file of town populations",
    )
    for month_option in ("--first-cohort", "--last-cohort", "--end-month"):
        retention.add_argument(month_option, metavar="YYYYMM")
    retention.add_argument(
        "--keep-months",
        action="store_true",
        help="also maintain the month-by-month table",
    )

    credit = add_command(
        "credit",
        run_credit_job,
        "train the default network, score the test applicants and validate the scores",
        train_file="CSV of training applicants",
        test_file="CSV of test applicants",
    )
    credit.add_argument(
        "--bad-share", type=float, help="share of bad payers after rebalancing"
    )

    score = add_command(
        "score",
        run_scoring_job,
        "decide on new applicants with a network that the credit job saved",
        model_folder="the `model` folder of a credit job",
        applicant_file="CSV of applicants",
    )
    score.add_argument(
        "--max-features", type=int, help="most inputs that the saved network may have"
    )

    segments = add_command(
        "segments",
        run_segmentation_job,
        "segment the questionnaire's respondents",
        export_file="raw export lines",
    )
    segments.add_argument("--clusters", type=int, help="number of segments")
    segments.add_argument(
        "--scaling",
        choices=get_args(ScalingMethod),
        help="scaling of the answer counts and numbers",
    )
    for feature_group in ("usage", "fees"):
        segments.add_argument(
            f"--{feature_group}",
            nargs="*",
            help="numeric columns that the segments are also built from",
        )
        segments.add_argument(
            f"--{feature_group}-aggregate",
            type=_aggregate,
            help=f"one of {', '.join(AGGREGATES)}",
        )
    segments.add_argument(
        "--max-map-width", type=int, help="most features for which the map is computed"
    )

    assign = add_command(
        "assign",
        run_assignment_job,
        "put the respondents of a later export into saved segments",
        centres_folder="the `centres` folder of a segments job",
        export_file="raw export lines",
    )
    assign.add_argument(
        "--max-cells", type=int, help="most entries that the saved centres may have"
    )

    digits = add_command(
        "digits",
        _run_digits,
        "train the digit reader and classify new scans",
        image_table="Parquet table of labelled images",
        scan_folder="folder of PNG scans",
    )
    digits.add_argument("--batch-size", type=int, help="images per training step")

    add_command(
        "report",
        run_report,
        "store one of the ready-made reports",
        REPORTS,
        data_dir="folder of Parquet tables",
    )

    stream = add_command(
        "stream",
        run_stream,
        "keep a table current as files arrive",
        STREAMING_JOBS,
        inbox="folder in which the files arrive",
        data_dir="folder of the standing Parquet tables and saved networks",
    )
    stream.add_argument(
        "--trigger",
        help="interval such as '1 minute'; without it, stop once the inbox is worked off",
    )

    for subparser in (retention, credit, score):
        subparser.add_argument(
            "--renames",
            type=_parse_key_value_pairs,
            metavar="OLD=NEW,...",
            help="the inputs' own column names",
        )
    for subparser in (credit, score):
        subparser.add_argument(
            "--cutoff", type=float, help="highest default probability that is approved"
        )
        subparser.add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks inside quoted fields",
        )
    for subparser in (credit, digits):
        subparser.add_argument(
            "--epochs", type=int, help="passes over the training rows"
        )
        subparser.add_argument(
            "--workers",
            type=int,
            help="tasks that train side by side; their number shapes the weights",
        )
    for subparser in (segments, assign):
        subparser.add_argument(
            "--questions",
            nargs="*",
            help="answer columns that the segments are built from",
        )
    for subparser in (credit, segments):
        subparser.add_argument(
            "--max-levels",
            type=int,
            help="most distinct values that the category columns may have",
        )
    for subparser in (credit, segments, digits):
        subparser.add_argument("--seed", type=int, help="seed of all random draws")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    options.pop("run")(build_session(), **options).show(truncate=False)


def _aggregate(name: str) -> Aggregate:
    if name not in AGGREGATES:
        raise argparse.ArgumentTypeError(f"choose one of {', '.join(AGGREGATES)}")
    return AGGREGATES[name]


def _parse_key_value_pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=") for pair in text.split(","))


def _run_retention(spark: SparkSession, **options) -> DataFrame:
    study_options = {
        field.name: options.pop(field.name)
        for field in fields(StudyConfig)
        if field.name in options
    }
    return run_retention_job(spark, study=StudyConfig(**study_options), **options)


def _run_digits(spark: SparkSession, image_table: str, **options) -> DataFrame:
    return run_digit_job(spark.read.parquet(image_table), **options)
