import time
from concurrent.futures import ThreadPoolExecutor

from millrace.loads.group_commit import GroupCommit


def add_concurrently(group_commit, num_threads):
    """Add one row from each of ``num_threads`` threads while the write lock is held.

    Return each thread's exception, or None if it succeeded.
    """
    with ThreadPoolExecutor(num_threads) as pool:
        with group_commit.lock:
            futures = [
                pool.submit(group_commit.add, [(i,)]) for i in range(num_threads)
            ]
            while len(group_commit._waiting) < num_threads:
                time.sleep(0.001)
        return [future.exception() for future in futures]


def test_batches_concurrent_rows_into_one_write():
    writes = []
    group_commit = GroupCommit(writes.append)
    assert add_concurrently(group_commit, 3) == [None] * 3
    group_commit.add([(9,)])
    assert list(map(sorted, writes)) == [[(0,), (1,), (2,)], [(9,)]]


def test_failed_write_raises_in_all_waiting_threads_and_is_not_retried():
    writes = []
    disk_full_error = OSError("no space left")

    def write(rows):
        if len(rows) > 1:
            raise disk_full_error
        writes.append(rows)

    group_commit = GroupCommit(write)
    assert add_concurrently(group_commit, 3) == [disk_full_error] * 3
    group_commit.add([(9,)])
    assert writes == [[(9,)]]
