"""Fault injection helpers that crash a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from skyledger.sources.files import Folder


class Crash(Exception):
    """Simulates a crash of the process running a job."""


@contextmanager
def crash_before_publishing(table: str, times: int = 1_000) -> Iterator[None]:
    """Crash writes to ``table`` after their data files are written but before they are committed."""
    original_create_text = Folder.create_text
    remaining_crashes = iter(range(times))

    def create_text_or_crash(folder: Folder, name: str, text: str) -> None:
        if (
            folder.path.endswith(f"/{table}")
            and next(remaining_crashes, None) is not None
        ):
            raise Crash(table)
        original_create_text(folder, name, text)

    with mock.patch.object(Folder, "create_text", create_text_or_crash):
        yield
