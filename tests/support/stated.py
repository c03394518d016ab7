"""Discover the jobs that have a reference SQL implementation."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

from gaugeworks.cli import jobs

JOBS = jobs()


def _find_reference_sql(name: str) -> str | None:
    sql_module = JOBS[name].__module__ + "_sql"
    return (
        getattr(import_module(sql_module), name.upper(), None)
        if find_spec(sql_module)
        else None
    )


REFERENCE_SQL = {
    name: _find_reference_sql(name) for name in JOBS if _find_reference_sql(name)
}
