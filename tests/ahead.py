"""Run the slow part of parametrized tests concurrently, as Spark is mostly idle on small data."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor


def precompute_cases(
    request, test_func: Callable, run_case: Callable
) -> Iterator[Callable]:
    """Submit ``run_case`` with the parameters of each selected case of ``test_func``.

    For use in a fixture. Yields a function that takes the same keyword arguments and blocks until
    that case's result is ready.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_func
    ]
    pool = ThreadPoolExecutor(6)
    futures = {frozenset(case.items()): pool.submit(run_case, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)
