"""Discovery of reports and jobs: the public functions that take ``(spark, source, ...)``."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

discover_jobs = ("reports", "quality", "plans", "replay", "streaming", "models")


def all_jobs() -> dict[str, Callable]:
    """Return all reports and jobs keyed by name, in module order."""
    jobs = {}
    for package_name in discover_jobs:
        package = import_module(f"binledger.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(import_module(module.name))
            jobs.update(
                {
                    name: job
                    for name, job in members.items()
                    if _is_job(job, module.name)
                }
            )
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    )
