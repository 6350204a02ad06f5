"""Run parametrized test cases concurrently, as planning dominates Spark's runtime on small data."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

THREADS = 5


def run_cases_in_parallel(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[Callable]:
    """Submit `run_case(**params)` for each selected test that uses the calling fixture.

    Yields a function that waits for the case with the given parameters and re-raises any exception.
    """
    pool = ThreadPoolExecutor(THREADS)
    futures = {
        frozenset(item.callspec.params.items()): pool.submit(
            run_case, **item.callspec.params
        )
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    }
    try:
        yield lambda **params: futures[frozenset(params.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)
