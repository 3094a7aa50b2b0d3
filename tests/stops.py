"""Fault injection helpers that simulate a process being killed at a chosen write."""

from collections.abc import Callable
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from tillbook.filesystem import Folder
from tillbook.sources.store import Table


class InjectedFailure(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_write(number: int):
    """Fail every commit, marker write and append from write ``number`` (1-based) onwards, before it takes effect."""
    write_counter = count(1)

    def inject_failure(write):
        def wrapper(*args):
            if next(write_counter) >= number:
                raise InjectedFailure
            return write(*args)

        return wrapper

    with (
        patch.object(Folder, "write_marker", inject_failure(Folder.write_marker)),
        patch.object(Table, "append", inject_failure(Table.append)),
    ):
        yield


def run_with_injected_failures(job: Callable[[], object]) -> None:
    """Retry the job until it succeeds, injecting a failure at the nth write of the nth attempt."""
    for number in count(1):
        try:
            with stop_at_write(number):
                job()
        except InjectedFailure:
            continue
        assert number > 1, "the job wrote nothing"
        return
