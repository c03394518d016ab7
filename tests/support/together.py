"""Run a test's parametrized cases concurrently, since a small job uses only one core."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_cases(
    request: pytest.FixtureRequest, test: Callable, run_case: Callable
) -> dict[str, Future]:
    """Return a ``run_case(name)`` future per selected case of a test parametrized by ``name``."""
    cases = [item for item in request.session.items if item.function is test]
    names = [case.callspec.params["name"] for case in cases]
    with ThreadPoolExecutor(min(os.cpu_count() or 1, 6)) as pool:
        return {name: pool.submit(run_case, name) for name in names}
