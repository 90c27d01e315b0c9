"""Discovery of the job entry points: public functions of odoflow.jobs taking (spark, source_dir)."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import odoflow.jobs


def all_jobs() -> dict:
    jobs = {}
    for info in pkgutil.iter_modules(odoflow.jobs.__path__):
        module = importlib.import_module(f"odoflow.jobs.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                jobs[name] = fn
    return jobs
