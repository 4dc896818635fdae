"""Build, check, publish and report on a target from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from tallyveil.errors import TallyveilError
from tallyveil.governance.erasure import erase_accounts, find_erasure_traces
from tallyveil.incremental.tables import KeyedTable
from tallyveil.masking.policies import CLEARANCE_ROLES
from tallyveil.masking.publish import publish_copies, publish_views, role_area, set_tags
from tallyveil.models.address import ADDRESS_SEED, load_archived_seed
from tallyveil.plans.build import build, get_built_models, resume
from tallyveil.plans.jobs import project_build
from tallyveil.plans.reports import CONTROL_AMOUNTS, control_totals
from tallyveil.quality.suite import SALES_CHECKS, run_suite
from tallyveil.session import start_session
from tallyveil.sources.csv_files import read_lines
from tallyveil.sources.seed import infer_seed, load_seed
from tallyveil.sources.tables import Sources
from tallyveil.storage.annotations import Annotations, Tag
from tallyveil.storage.target import Target

JOB_PACKAGES = (
    "plans",
    "sources",
    "models",
    "quality",
    "masking",
    "governance",
    "incremental",
    "streaming",
    "analytics",
    "learning",
)

EXIT_CHECKS_FAILED = 1
EXIT_ERROR = 2


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``jobs`` module, keyed by name."""
    modules = [import_module(f"tallyveil.{package}.jobs") for package in JOB_PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if checks failed, 2 on error."""
    options = _parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in available_jobs().items():
            print(f"{name:30}{_docstring_summary(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyveil").setLevel(logging.INFO)
    try:
        return (
            options.run(Target(start_session(), options.target, options.root), options)
            or 0
        )
    except TallyveilError as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_ERROR


def _build(target: Target, options: argparse.Namespace) -> None:
    """Build and check the whole project, build selected models, or resume an interrupted build."""
    if not (
        options.select or options.resume or options.materialize or options.declared_tags
    ):
        project_build(target.spark, options.sources, target).show(truncate=False)
        return
    sources = Sources(target.spark, options.sources)
    if options.resume:
        result = resume(sources, target)
    else:
        if not options.select:
            load_archived_seed(sources, target)
        result = build(
            sources,
            target,
            options.select,
            materializations=dict(options.materialize),
            declarations=(
                sources.read("model_columns") if options.declared_tags else None
            ),
        )
    print(f"tables written: {list(result.written)}; reused: {list(result.reused)}")
    if options.resume and all(map(target.has, CONTROL_AMOUNTS)):
        control_totals(target, result).show(truncate=False)


def _seed(target: Target, options: argparse.Namespace) -> None:
    """Load a CSV folder as the address seed or, with --name, as a seed with an inferred schema."""
    with read_lines(target.spark, options.folder) as lines:
        type_overrides = dict(options.type)
        seed = (
            infer_seed(lines, options.name, type_overrides)
            if options.name
            else ADDRESS_SEED
        )
        print(
            f"{target.qualified(seed.name)}: {load_seed(lines, seed, target).count()} rows"
        )


def _check(target: Target, options: argparse.Namespace) -> int:
    """Run the declared data quality checks on the built models."""
    result = run_suite(get_built_models(target), target)
    result.report.orderBy("passed", "model_name").show(
        len(SALES_CHECKS), truncate=False
    )
    return 0 if result.passed else EXIT_CHECKS_FAILED


def _publish(target: Target, options: argparse.Namespace) -> None:
    """Publish a tagged relation to each role, masked according to its stored tags."""
    publish = publish_views if options.views else publish_copies
    grants = options.grants and Sources(target.spark, options.grants).read(
        "role_grants"
    )
    for role in publish(target, options.relation, options.roles, grants):
        print(f"{role}: {role_area(target, role).qualified(options.relation)}")


def _tag(target: Target, options: argparse.Namespace) -> None:
    """Set or remove masking tags and immediately update the relation's published outputs."""
    tags = {column: Tag(name, value) for column, name, value in options.set}
    set_tags(target, options.relation, dict.fromkeys(options.remove) | tags)


def _erase(target: Target, options: argparse.Namespace) -> None:
    """Process account erasure requests and list the old folders that must then be expired."""
    requests = Sources(target.spark, options.sources).read("erasure_requests")
    for folder in erase_accounts(target, requests):
        print(folder)


def _traces(target: Target, options: argparse.Namespace) -> int:
    """List the tables and retained folders that still contain rows for erased accounts."""
    trace_counts = (
        find_erasure_traces(target)
        .groupBy("relation_name", "area", "folder")
        .sum("row_count")
    )
    lines = [
        f"{folder or (target.area(area) if area else target).qualified(name)}: {row_count} rows"
        for name, area, folder, row_count in trace_counts.collect()
    ]
    print("\n".join(sorted(lines)) or "no traces")
    return EXIT_CHECKS_FAILED if lines else 0


def _compact(target: Target, options: argparse.Namespace) -> None:
    """Compact an upsert table by merging its appended batches into the base data."""
    KeyedTable(target, options.relation).compact()


def _describe(target: Target, options: argparse.Namespace) -> None:
    """List the target's relations with their columns, descriptions and tags."""
    for name in target.relations():
        metadata = target.version(name).annotations
        print(f"{target.qualified(name)}: {metadata.description}")
        for column, data_type in target.read(name).dtypes:
            tag = (
                " [{} = {}]".format(*metadata.tags[column])
                if column in metadata.tags
                else ""
            )
            print(
                f"  {column} {data_type}{tag}  {metadata.columns.get(column, '')}".rstrip()
            )


def _run(target: Target, options: argparse.Namespace) -> None:
    """Run a job and show its first rows, optionally saving the full result."""
    job = available_jobs()[options.job]
    job_kwargs = (
        {"target": target} if "target" in inspect.signature(job).parameters else {}
    )
    result = job(target.spark, options.sources, **job_kwargs)
    if options.save_as:
        result = target.store(
            options.save_as, result, Annotations(_docstring_summary(job))
        )
    result.show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyveil", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that run accepts.")

    def add_command(
        name: str, handler: Callable, reads_sources: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--root", required=True, help="folder that holds the targets"
        )
        subparser.add_argument(
            "--target", default="dev", help="such as dev or prod (default: dev)"
        )
        if reads_sources:
            subparser.add_argument(
                "--sources", required=True, help="folder of the source tables"
            )
        return subparser

    def add_repeatable_option(
        subparser: argparse.ArgumentParser, flag: str, *metavars: str, help_text: str
    ) -> None:
        subparser.add_argument(
            flag,
            nargs=len(metavars),
            action="append",
            default=[],
            metavar=metavars,
            help=help_text,
        )

    build_parser = add_command("build", _build, reads_sources=True)
    add_repeatable_option(
        build_parser,
        "--materialize",
        "MODEL",
        "KIND",
        help_text="view, table or ephemeral",
    )
    build_parser.add_argument(
        "--declared-tags", action="store_true", help="tag as model_columns says"
    )
    scope_group = build_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--select", nargs="+", metavar="MODEL", help="build only these models"
    )
    scope_group.add_argument(
        "--resume", action="store_true", help="finish the last build"
    )

    seed_parser = add_command("seed", _seed)
    seed_parser.add_argument("folder")
    seed_parser.add_argument(
        "--name", help="table name; columns and types are then inferred"
    )
    add_repeatable_option(
        seed_parser, "--type", "COLUMN", "TYPE", help_text="override an inferred type"
    )

    add_command("check", _check)

    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("relation")
    publish_parser.add_argument("--roles", nargs="+", default=list(CLEARANCE_ROLES))
    publish_parser.add_argument(
        "--views", action="store_true", help="publish views instead of copies"
    )
    publish_parser.add_argument(
        "--grants", metavar="SOURCES", help="clear roles by this role_grants"
    )

    tag_parser = add_command("tag", _tag)
    tag_parser.add_argument("relation")
    add_repeatable_option(
        tag_parser,
        "--set",
        "COLUMN",
        "NAME",
        "VALUE",
        help_text="set or change a column's tag",
    )
    tag_parser.add_argument(
        "--remove", nargs="+", default=[], metavar="COLUMN", help="untag columns"
    )

    add_command("erase", _erase, reads_sources=True)
    add_command("traces", _traces)
    add_command("compact", _compact).add_argument("relation")
    add_command("describe", _describe)

    run_parser = add_command("run", _run, reads_sources=True)
    run_parser.add_argument("job", choices=available_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--save-as", metavar="TABLE", help="store the result in the target"
    )
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
