"""Run jobs concurrently before the tests that check them, since one job on small inputs leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def running_ahead(spark, planned):
    """Submit the (job, folder) pairs to a thread pool and yield a function that waits for a pair's Arrow result."""

    def run_job(job, folder):
        return job(spark, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        futures = {pair: pool.submit(run_job, *pair) for pair in planned}
        yield lambda job, folder: futures[job, folder].result()
    finally:
        pool.shutdown(cancel_futures=True)
