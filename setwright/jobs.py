"""Job discovery and option parsing."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType, NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from setwright import plans, streaming
from setwright.errors import InputError


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``plans`` and ``streaming`` that take ``spark`` and ``data_dir`` first."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: job
        for module in modules
        for name, job in find_module_jobs(module).items()
    }


def find_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for name, job in vars(module).items()
        if _is_job(name, job, module.__name__)
    }


def _is_job(name: str, value: object, module_name: str) -> bool:
    if (
        name.startswith("_")
        or not inspect.isfunction(value)
        or value.__module__ != module_name
    ):
        return False
    return list(inspect.signature(value).parameters)[:2] == ["spark", "data_dir"]


def takes_output_dir(job: Callable[..., DataFrame]) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def option_names(job: Callable[..., DataFrame]) -> list[str]:
    return [
        name
        for name in list(inspect.signature(job).parameters)[2:]
        if name != "output_dir"
    ]


def parse_options(
    job: Callable[..., DataFrame], raw_options: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments using the job's type hints. Repeat a name to pass a list."""
    options: dict = {}
    for name, _, raw_value in (option.partition("=") for option in raw_options):
        if name not in option_names(job):
            raise InputError(
                f"{job.__name__} has no option {name}; it has {', '.join(option_names(job)) or 'none'}"
            )
        annotation = inspect.signature(job).parameters[name].annotation
        value_type = next(
            (type_arg for type_arg in get_args(annotation) if type_arg is not NoneType),
            annotation,
        )
        try:
            options[name] = (
                [*options.get(name, []), value_type(raw_value)]
                if get_origin(annotation) is Sequence
                else value_type(raw_value)
            )
        except ValueError as error:
            raise InputError(f"{raw_value!r} is no value for {name}") from error
    return options


def summary(job: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(job).splitlines()[0]
