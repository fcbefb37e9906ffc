"""Discovery of the packaged jobs and streaming jobs by name, for the CLI."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from farelake.streaming.runner import LiveResult

JOB_PACKAGES = ("medallion", "quality", "live", "reports", "geo", "models", "examples")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions whose first two parameters are `spark` and `data_dir`, keyed by name."""
    return {
        function.__name__: function
        for function in _iter_public_functions()
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_streaming_jobs() -> dict[str, Callable[..., LiveResult]]:
    """Return the `keep_<name>` functions, which start streaming queries, keyed by `<name>`."""
    return {
        function.__name__.removeprefix("keep_"): function
        for function in _iter_public_functions()
        if function.__name__.startswith("keep_")
    }


def _iter_public_functions() -> Iterator[Callable]:
    for package in (import_module(f"farelake.{name}") for name in JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module.name)).items():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module.name
                )
                if is_module_function and not name.startswith("_"):
                    yield member
