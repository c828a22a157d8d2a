"""Monthly billing reports on Spark: from ERP extracts to client reports and a ledger."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from billmill import commands
from billmill.catalog import ParameterError, get_public_functions, get_builtin_queries
from billmill.session import build_session

# argparse settings for each parameter of the functions in billmill.commands.
OPTIONS = {
    "workbooks": {"help": "folder of Excel extracts"},
    "inbox": {"help": "folder with the tables extract_files and extract_lines"},
    "ledger": {"help": "the ledger table; a missing one counts as empty"},
    "output": {"help": "folder for the tables that the job writes"},
    "archive": {"help": "root folder of the client archive"},
    "uploads": {"help": "Parquet data of uploaded sheet rows"},
    "drops": {"help": "folder of CSV drops"},
    "every": {
        "help": "polling interval such as '1 minute'; without it the input is drained once"
    },
    "to": {"help": "folder to write to"},
    "file_format": {
        "help": "format of the result",
        "choices": ["parquet", "csv", "xlsx"],
    },
    "ids": {"help": "ids of ledger rows", "type": int, "nargs": "+"},
    "month": {
        "help": "the month, as MM-yyyy, to export or to file uploads and drops under"
    },
    "source": {"help": "Parquet data with the ledger's columns"},
    "edits": {"help": "Parquet data of update and delete requests"},
    "url": {
        "help": "JDBC address; the login is read from BILLMILL_DB_USER and BILLMILL_DB_PASSWORD"
    },
    "table": {"help": "the table's path, or its name in the database"},
    "mart": {"help": "the client's mart table"},
    "client": {"help": "client code"},
    "share": {"help": "root folder of the report share"},
    "data": {"help": "folder with the input tables as NAME.parquet"},
    "name": {
        "help": "name of the query",
        "metavar": "NAME",
        "choices": get_builtin_queries(),
    },
    "param": {
        "help": "a parameter of the query",
        "metavar": "NAME=VALUE",
        "action": "append",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function in :mod:`billmill.commands` and one option per parameter."""
    parser = argparse.ArgumentParser(prog="billmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in get_public_functions(commands).items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=help_text,
            description=help_text,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(command=command)
        for option, spec in inspect.signature(command).parameters.items():
            if option != "spark":
                flag = "--" + option.replace("_", "-")
                subparser.add_argument(
                    flag, required=spec.default is spec.empty, **OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    parser = build_parser()
    kwargs = vars(parser.parse_args(argv))
    command = kwargs.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("billmill").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        kwargs["spark"] = build_session(f"billmill {command.__name__}")
    try:
        command(**kwargs)
    except ParameterError as error:
        parser.error(str(error))
