"""Independent Spark jobs side by side."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Sequence

# Independent fits submitted at once.
PARALLEL_FITS = 4


def run_parallel(jobs: Sequence[Callable[[], object]], parallelism: int = PARALLEL_FITS) -> list:
    """Run independent Spark jobs from a thread pool; results keep the input order."""
    if parallelism <= 1 or len(jobs) <= 1:
        return [j() for j in jobs]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(jobs))) as pool:
        return list(pool.map(lambda j: j(), jobs))
