"""Fault injection helpers that simulate a crash or a concurrent job before a table write."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

from playtally.store import Table


class Stopped(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stop_before_writing(table: Table) -> Iterator[None]:
    """Raise ``Stopped`` on any write to ``table.path`` within this context."""
    original_write = Table._write

    def write_or_raise(self, *args, **kwargs):
        if self.path == table.path:
            raise Stopped
        original_write(self, *args, **kwargs)

    with mock.patch.object(Table, "_write", write_or_raise):
        yield


@contextmanager
def meanwhile(table: Table, other_job: Callable[[], None]) -> Iterator[None]:
    """Run ``other_job`` just before the first write to ``table.path`` within this context."""
    original_write = Table._write
    pending_jobs = [other_job]

    def write_after_other_job(self, *args, **kwargs):
        if self.path == table.path and pending_jobs:
            pending_jobs.pop()()
        original_write(self, *args, **kwargs)

    with mock.patch.object(Table, "_write", write_after_other_job):
        yield
    assert not pending_jobs
