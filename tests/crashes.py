"""Fault injection helpers that crash a job immediately before or after a commit marker is written."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from emberfit.sources import files


class Crash(Exception):
    """A failure injected by a test."""


@contextmanager
def crash_before_commit(path_part: str) -> Iterator[None]:
    """Raise before writing any commit marker whose path contains ``path_part``."""
    create_marker = files.create_marker

    def crash_before_marker(spark, path: str) -> None:
        if path_part in path:
            raise Crash(f"made-up crash at {path}")
        create_marker(spark, path)

    with mock.patch.object(files, "create_marker", crash_before_marker):
        yield


@contextmanager
def crash_after_commit(path_part: str) -> Iterator[None]:
    """Raise immediately after writing any commit marker whose path contains ``path_part``."""
    create_marker = files.create_marker

    def crash_after_marker(spark, path: str) -> None:
        create_marker(spark, path)
        if path_part in path:
            raise Crash(f"made-up crash after {path}")

    with mock.patch.object(files, "create_marker", crash_after_marker):
        yield
