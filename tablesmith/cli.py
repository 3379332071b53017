"""Command-line interface with one subcommand per job and arguments derived from the job's signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablesmith.plans import (
    crawl,
    explain,
    explore,
    features,
    ingest,
    library,
    prepare,
    repair,
    score,
    stack,
    train,
    tune,
)
from tablesmith.queries.catalog import all_queries
from tablesmith.session import build_session
from tablesmith.sources.outputs import OutputFolder
from tablesmith.streaming import frontier, scoring


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a predefined query on a data directory and write the result to a table named after the query."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query '{name}'. Choose from: {', '.join(sorted(queries))}"
        )
    return OutputFolder(spark, output).write_table(name, queries[name](spark, data_dir))


JOBS = (
    ingest.ingest_exports,
    ingest.ingest_large_csv,
    ingest.export_one_csv,
    ingest.ingest_archives,
    ingest.load_stage_files,
    prepare.prepare,
    prepare.prepare_by_dictionary,
    prepare.type_stays,
    prepare.split_stays,
    prepare.fit_encoder,
    prepare.encode_stays,
    prepare.restore_units,
    prepare.draw_samples,
    repair.apply_corrections,
    repair.fit_hospital_medians,
    repair.fill_by_hospital,
    repair.fill_by_cluster,
    repair.impute_prior_risk,
    repair.check_imputed_risk,
    features.build_features,
    features.code_crosses,
    features.code_numbers,
    features.code_by_targets,
    explore.explore,
    explore.project_stays,
    train.learn,
    train.train_model,
    train.train_and_predict,
    train.train_engineered,
    train.train_through,
    train.train_on_pseudo_labels,
    train.select_features,
    stack.train_stack,
    stack.export_pipeline,
    stack.predict_by_pipeline,
    tune.search_randomly,
    tune.search_grid,
    tune.bag_seeds,
    score.predict_stays,
    score.predict_exports,
    score.select_pseudo_labels,
    score.build_history,
    explain.report_classes,
    explain.rank_features,
    scoring.score_requests,
    scoring.score_inbox,
    crawl.catalog_files,
    crawl.triage_responses,
    crawl.ingest_listings,
    crawl.merge_state,
    crawl.run_cycle,
    crawl.plan_downloads,
    crawl.grow_roster,
    library.decode_rewards,
    library.export_library,
    library.build_gameplay,
    frontier.follow_crawl,
    query,
)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    element_type, *_ = typing.get_args(annotation) or [annotation]
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        is_list = typing.get_origin(annotation) is Sequence
        kwargs = {
            "type": element_type,
            "nargs": "*" if is_list else None,
            "metavar": element_type.__name__.upper(),
        }
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the job signatures.

    Required parameters become positional arguments, parameters with defaults become options, and config dataclasses
    expand to one option per field.
    """
    parser = argparse.ArgumentParser(
        prog="tablesmith", description="Run one of the Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif dataclasses.is_dataclass(parameter.default):
                for field, annotation in typing.get_type_hints(
                    parameter.annotation
                ).items():
                    _add_option(
                        subparser,
                        f"{parameter.name}_{field}",
                        annotation,
                        getattr(parameter.default, field),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def get_job_arguments(args: argparse.Namespace) -> dict:
    """Build the keyword arguments for ``args.job`` from the parsed command line."""
    arg_values, job_kwargs = vars(args), {}
    for parameter in _get_job_parameters(args.job):
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                field: arg_values[f"{parameter.name}_{field}"]
                for field in vars(parameter.default)
            }
            job_kwargs[parameter.name] = parameter.annotation(**fields)
        else:
            job_kwargs[parameter.name] = arg_values[parameter.name]
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.job(
            build_session(f"tablesmith {args.job.__name__}"), **get_job_arguments(args)
        )
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"tablesmith: {error}\n")
