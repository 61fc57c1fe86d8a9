"""A lease-based file lock in a shared folder, for jobs that must not run concurrently."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pricewright.sources.paths import SharedPath
from pricewright.sources.store import Store

LEASE = timedelta(minutes=5)
_RENEWALS_PER_LEASE = 5


class AlreadyRunningError(RuntimeError):
    """Another run of the job holds the lock."""


@contextmanager
def only_one_run(store: Store, job: str, lease: timedelta = LEASE) -> Iterator[None]:
    """Hold the job's lock for a ``with`` block, or raise `AlreadyRunningError`.

    Each run writes its own lock file before checking for others, so if two runs start together at
    least one backs off, on any file system. A heartbeat renews the lock while the run is active.
    A stale lock file from a killed run expires after ``lease``.
    """
    lock_dir = SharedPath(store.spark, store.path(f"locks/{job}"))
    lock_id = uuid.uuid4().hex
    lock_file = lock_dir / lock_id
    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(lease.total_seconds() / _RENEWALS_PER_LEASE):
            lock_file.touch()

    lock_file.touch()
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        lock_mtimes = lock_dir.entries()
        now = lock_mtimes.pop(lock_id)
        if any(now - mtime < lease.total_seconds() for mtime in lock_mtimes.values()):
            raise AlreadyRunningError(
                f"Another run of {job} holds the lock in {lock_dir}."
            )
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        lock_file.remove()
