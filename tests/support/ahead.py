"""Run parametrized tests' Spark jobs concurrently, since planning dominates small queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

CONCURRENT_CASES = 6


def precompute_cases(
    request: pytest.FixtureRequest, compute: Callable[..., object]
) -> Iterator[dict[str, Future]]:
    """Submit ``compute(**params)`` for each selected test in the module that uses the fixture.

    Intended for module-scoped fixtures. Yields a dict of futures keyed by test node ID.
    """
    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(CONCURRENT_CASES)
    yield {
        item.nodeid: pool.submit(compute, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)
