"""Command-line interface with one subcommand per job and arguments derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from typing import Any, get_type_hints

from pyspark.sql import DataFrame

from cellgauge.metrics.model import ModelError
from cellgauge.ml.registry import UnknownModel
from cellgauge.plans import (
    analyses,
    anomalies,
    areas,
    features,
    following,
    forecasts,
    loading,
    metrics,
    model_ops,
    profiling,
    publishing,
    searching,
    updates,
    workflow,
)
from cellgauge.session import build_session

_MODULES = (
    loading,
    profiling,
    areas,
    searching,
    metrics,
    analyses,
    features,
    anomalies,
    forecasts,
    model_ops,
    workflow,
    updates,
    publishing,
    following,
)


class _Pairs(argparse.Action):
    """Parse ``name=value`` arguments into a dict."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


# argparse options for each parameter type. Other types, such as models, are not exposed in the CLI.
_ARGUMENT_OPTIONS_BY_TYPE = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Decimal: {"type": Decimal},
    date: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, Any] | None: {"nargs": "+", "action": _Pairs, "metavar": "NAME=VALUE"},
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        "cellgauge", description="Network quality analytics on Spark"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        doc = inspect.getdoc(job).replace("%", "%%")
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        hints = get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            kwargs = _ARGUMENT_OPTIONS_BY_TYPE.get(hints[parameter.name])
            if kwargs and parameter.default is parameter.empty:
                command.add_argument(parameter.name, **kwargs)
            elif kwargs:
                option = f"--{parameter.name.replace('_', '-')}"
                default = parameter.default
                command.add_argument(
                    option, default=default, help=f"default: {default}", **kwargs
                )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either show the first rows or save the full result as Parquet."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = jobs()[options.pop("job")]
    num_rows = options.pop("show")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cellgauge").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except (ModelError, UnknownModel, FileNotFoundError) as error:
        parser.exit(1, f"cellgauge: {error}\n")
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=60)
