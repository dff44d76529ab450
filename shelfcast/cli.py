"""Run a job from the command line: ``python -m shelfcast <job> <data folder> [options]``.

A job's keyword arguments are exposed as options. Pass ``--help`` after the job name to list them.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from shelfcast.functions.stock_rules import ExponentialPolicy, LinearPolicy
from shelfcast.models.settings import FULL, QUICK
from shelfcast.operators.allocation import STATED_LIMITS
from shelfcast.plans import (
    estimates,
    evaluation,
    experiments,
    features,
    forecasting,
    ingest,
    insights,
    live,
    maintenance,
    preparation,
    stocking,
)
from shelfcast.session import session_builder

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    forecasting,
    ingest,
    preparation,
    features,
    maintenance,
    stocking,
    evaluation,
    insights,
    estimates,
    live,
    experiments,
)

# Named presets for dataclass-valued options.
_PRESETS = {
    "settings": {"quick": QUICK, "full": FULL},
    "policy": {"exponential": ExponentialPolicy(), "linear": LinearPolicy()},
    "limits": {"stated": STATED_LIMITS},
}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs exported by the job modules, keyed by name."""
    return {
        name: getattr(module, name)
        for module in _JOB_MODULES
        for name in module.__all__
    }


def parse_option(name: str, default: Any, text: str) -> Any:
    """Parse ``text``, inferring the target type from ``default``.

    Lists are comma-separated. A dataclass is given as an optional preset followed by
    ``field=value`` overrides, as in ``full,rounds=500``.
    """
    if is_dataclass(default):
        items = text.split(",")
        if items[0] in _PRESETS.get(name, {}):
            default = _PRESETS[name][items.pop(0)]
        overrides = dict(item.split("=", 1) for item in items)
        if unknown := overrides.keys() - {field.name for field in fields(default)}:
            raise ValueError(f"unknown fields {sorted(unknown)}")
        values = {
            key: parse_option(key, getattr(default, key), overrides[key])
            for key in overrides
        }
        return replace(default, **values)
    if isinstance(default, tuple | range):
        return tuple(
            parse_option(name, next(iter(default), 0), item) for item in text.split(",")
        )
    if isinstance(default, date):
        return date.fromisoformat(text)
    if isinstance(default, bool):
        return bool(["false", "true"].index(text))
    if text == "none":
        return None
    return int(text) if default is None else type(default)(text)


def _parse_cli_option(name: str, default: Any, text: str) -> Any:
    try:
        return parse_option(name, default, text)
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{text!r}: {error}") from error


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--output", help="new folder for the result, instead of a sample"
        )
        for option, default in (job.__kwdefaults__ or {}).items():
            flag = "--" + option.replace("_", "-")
            if option == "work_dir":
                subparser.add_argument(
                    flag, help="folder for stored results; reuse it to continue"
                )
            elif option.endswith("_dir"):
                subparser.add_argument(flag, help="a folder")
            elif not callable(default):
                parse_value = partial(_parse_cli_option, option, default)
                subparser.add_argument(
                    flag, type=parse_value, default=default, help=f"default: {default}"
                )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job from ``offered``, which defaults to the retail jobs."""
    offered = offered or discover_jobs()
    options = vars(build_parser(offered).parse_args(argv))
    name = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    result_df = offered[name](
        session_builder(f"shelfcast {name}").getOrCreate(), **options
    )
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)
