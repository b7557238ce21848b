"""Discovery and argument parsing for the built-in jobs."""

import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("jobs", "audits", "analytics", "streaming", "learning")
_ARGUMENT_PARSERS = {
    bool: {"true": True, "false": False}.__getitem__,
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda hours: timedelta(hours=float(hours)),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions that take ``spark`` and ``folder`` first and return a DataFrame."""
    packages = [import_module(f"{__package__}.{name}") for name in _JOB_PACKAGES]
    modules = [
        import_module(module.name)
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def parse_job_arguments(job: Callable, assignments: Iterable[str]) -> dict[str, object]:
    """Parse strings like ``places=3`` into keyword arguments, inferring each type from the parameter's default.

    Dates and timestamps use ISO format, durations are in hours, and lists are comma-separated.
    """
    parameters = inspect.signature(job).parameters
    arguments = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        default = parameters[name].default if name in parameters else None
        is_list = isinstance(default, tuple)
        parser = _ARGUMENT_PARSERS.get(type(default[0] if is_list else default))
        if parser is None:
            raise ValueError(
                f"{job.__name__} has no parameter {name} that can be set from text"
            )
        arguments[name] = (
            [parser(item) for item in raw_value.split(",")]
            if is_list
            else parser(raw_value)
        )
    return arguments


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "folder"]
        and signature.return_annotation is DataFrame
    )
