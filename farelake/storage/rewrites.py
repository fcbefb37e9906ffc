"""Crash-recoverable replacement of the data files in a set of partitions.

New files are first staged in a versioned folder with a plan listing the partitions they replace.
Publishing that folder is the commit point, and each subsequent step writes a marker to it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from farelake.storage.folders import Folder
from farelake.storage.tables import PartitionSpec

_REWRITES_FOLDER = "_rewrites"


class Rewrite:
    """The latest rewrite of a table, stored in a folder named `<number>-<generation>`."""

    def __init__(self, table: Folder):
        self._table = table
        latest = max(table / _REWRITES_FOLDER, default="0-0")
        self._folder = table / _REWRITES_FOLDER / latest
        self._number, self.generation = map(int, latest.split("-"))

    def is_unfinished(self) -> bool:
        """Return whether the rewrite has been committed but not fully applied."""
        return self._number > 0 and not (self._folder / "filled").exists()

    def begin_next(
        self,
        staging_dir: Folder,
        old_partitions: list[PartitionSpec],
        moves: Mapping[str, str],
        retained_files: Sequence[str] = (),
        new_rows: bool = False,
    ) -> None:
        """Commit a plan to clear `old_partitions` and move paths from `staging_dir` into the table.

        `retained_files` are moved out of those partitions and restored afterwards. `new_rows` means
        that streams would mistake the result for an append, and increments the generation.
        """
        retained_files = {
            f"spared/{index}": file for index, file in enumerate(retained_files)
        }
        (staging_dir / "plan").write_text(
            json.dumps(
                {"old": old_partitions, "spared": retained_files, "moves": moves}
            )
        )
        name = f"{self._number + 1:010d}-{self.generation + new_rows}"
        staging_dir.move_to(self._table / _REWRITES_FOLDER / name)

    def finish(
        self,
        clear_partitions: Callable[[list[PartitionSpec]], None],
        publish_loads: Callable[[set[str]], None],
    ) -> None:
        """Run the remaining steps. `publish_loads` receives the populated load folders' names."""
        plan = json.loads((self._folder / "plan").read_text())
        if not (self._folder / "cleared").exists():
            for backup_path, file in plan["spared"].items():
                if not (self._folder / backup_path).exists():
                    (self._table / file).move_to(self._folder / backup_path)
            clear_partitions(plan["old"])
            (self._folder / "cleared").make()
        moves = plan["moves"] | plan["spared"]
        for source, target in moves.items():
            if (self._folder / source).exists():
                (self._folder / source).move_to(self._table / target)
        publish_loads({target.partition("/")[0] for target in moves.values()})
        (self._folder / "filled").make()
