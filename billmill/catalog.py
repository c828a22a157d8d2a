"""Registry of the built-in queries exposed by the CLI."""

import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from billmill.plans import (
    clients,
    history,
    ledger,
    orders,
    quality,
    share,
    sheets,
    values,
)

QueryFunction = Callable[..., DataFrame]

QUERY_MODULES = (orders, share, ledger, sheets, values, quality, clients, history)

# Parameter parsers by type annotation. Parameters of any other type remain strings.
PARAMETER_PARSERS = {
    int: int,
    date: date.fromisoformat,
    datetime | None: datetime.fromisoformat,
    Sequence[str]: lambda text: text.split(";"),
}


class ParameterError(ValueError):
    """Raised when a query parameter is unknown or its value cannot be parsed."""


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the module, in source order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_builtin_queries() -> dict[str, QueryFunction]:
    """Return the queries in :mod:`billmill.plans`, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in get_public_functions(module).items()
        if inspect.signature(function).return_annotation is DataFrame
    }


def format_query_list(queries: dict[str, QueryFunction]) -> str:
    """Format one line per query with its name and docstring summary."""
    width = max(map(len, queries))
    return "\n".join(
        f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )


def describe_query(query: QueryFunction) -> str:
    """Return the query's docstring followed by its optional parameters and their defaults."""
    param_lines = [
        f"--param {name}=...  (default: {spec.default})"
        for name, spec in _get_optional_parameters(query).items()
    ]
    return "\n".join([inspect.getdoc(query), "", *param_lines]).strip()


def parse_parameters(
    query: QueryFunction, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse assignments such as ``run_date=2024-07-31`` into keyword arguments for the query."""
    optional_params = _get_optional_parameters(query)
    kwargs = {}
    for assignment in assignments:
        name, separator, raw_value = assignment.partition("=")
        if name not in optional_params or not separator:
            raise ParameterError(
                f"{assignment}: {query.__name__} takes NAME=VALUE for {list(optional_params)}"
            )
        try:
            kwargs[name] = PARAMETER_PARSERS.get(optional_params[name].annotation, str)(
                raw_value
            )
        except ValueError as error:
            raise ParameterError(f"{assignment}: {error}") from error
    return kwargs


def _get_optional_parameters(query: QueryFunction) -> dict[str, inspect.Parameter]:
    """Return the query parameters that have a default value."""
    return {
        name: spec
        for name, spec in inspect.signature(query).parameters.items()
        if spec.default is not spec.empty
    }
