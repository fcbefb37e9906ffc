"""Fault injection: crash after a load's files are moved into place but before it is committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from farelake.storage.folders import Folder


@contextmanager
def crash_after_write(table_path: str = "") -> Iterator[None]:
    """Fail the next load into any table whose path contains `table_path`."""
    original_move_to = Folder.move_to

    def move_and_crash(staged: Folder, target: Folder) -> None:
        original_move_to(staged, target)
        if table_path in "/".join(target.uri.split("/")[-3:-1]):
            raise RuntimeError("a crash made up for the test")

    with patch.object(Folder, "move_to", move_and_crash):
        yield
