"""Fault injection that fails a job after it writes its data but before it commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from spanlens.filesystem import HadoopFolder


class Stopped(Exception):
    """A simulated failure injected by a test."""


@contextmanager
def stop_before_commit(number: int = 1) -> Iterator[None]:
    """Raise ``Stopped`` on the ``number``-th commit attempted within the context."""
    original_publish = HadoopFolder.publish
    commit_counter = count(1)

    def publish_or_fail(folder: HadoopFolder, name: str, content: bytes) -> None:
        if name.endswith(".json") and next(commit_counter) == number:
            raise Stopped
        original_publish(folder, name, content)

    with patch.object(HadoopFolder, "publish", publish_or_fail):
        yield
