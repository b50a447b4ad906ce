"""Shared CLI option definitions, keyed by command parameter name."""

import os
from argparse import ArgumentParser
from datetime import date, datetime
from inspect import Parameter

from wellpulse.cli.tools import QUERIES
from wellpulse.streaming.rollups import ROLLUPS

# Unlike a CLI argument, an environment variable is not shown in the process list or Spark logs.
API_KEY_VARIABLE = "WELLPULSE_API_KEY"

OPTIONS = {
    "input_dir": {
        "flag": "--input",
        "help": "folder of input tables, or another job's output",
    },
    "output_dir": {"flag": "--output", "help": "folder of the job's tables"},
    "api_key": {"help": f"the valid key; by default from ${API_KEY_VARIABLE}"},
    "rules": {"metavar": "FILE", "help": "TOML file of alert rules to use instead"},
    "routes": {
        "metavar": "FILE",
        "help": "TOML file of notification routes to use instead",
    },
    "panels": {"metavar": "FILE", "help": "TOML file of panels to use instead"},
    "rule": {"help": "id of the rule whose threshold and hold apply"},
    "day": {
        "type": date.fromisoformat,
        "help": "redo only this UTC day, as YYYY-MM-DD",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "last day to train on, as YYYY-MM-DD",
    },
    "end": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless it names a zone",
    },
    "range_s": {"type": int, "help": "seconds that the panels show"},
    "retention_days": {"type": int, "help": "days for which samples are kept"},
    "days": {"type": int, "help": "days to forecast"},
    "monitor": {"help": "value of the monitor label on all samples"},
    "environment": {"help": "value of the environment label on all samples"},
    "every_s": {"type": int, "help": "keep running, and look for new files this often"},
    "max_files": {"type": int, "help": "the most files per micro-batch"},
    "rollup": {"choices": ROLLUPS, "help": "the totals to keep"},
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "as listed by list-queries",
    },
    "alias": {
        "action": "append",
        "nargs": 2,
        "metavar": ("YOURS", "STANDARD"),
        "help": "read a metric or a job of yours under the standard name; may be repeated",
    },
}


def add_option(parser: ArgumentParser, parameter: Parameter) -> None:
    """Add the CLI option for a command parameter. It is required unless it has a default."""
    kwargs = dict(OPTIONS[parameter.name])
    flag = kwargs.pop("flag", f"--{parameter.name.replace('_', '-')}")
    default = parameter.default
    if parameter.name == "api_key":
        default = os.environ.get(API_KEY_VARIABLE) or default
    elif default and default is not Parameter.empty:
        kwargs["help"] += f" (default: {default})"
    required = default is Parameter.empty
    parser.add_argument(
        flag, dest=parameter.name, required=required, default=default, **kwargs
    )
