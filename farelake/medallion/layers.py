"""The bronze, silver and gold tables of a workspace."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from farelake import schemas
from farelake.storage.appends import AppendTable
from farelake.storage.results import SnapshotTable
from farelake.storage.tables import Table
from farelake.storage.workspace import Workspace


@dataclass(frozen=True)
class LayerNames:
    """Layer table names in `namespace.table` format."""

    bronze: str = "streaming_bronze.Taxi"
    silver: str = "streaming_silver.Taxi"
    gold: str = "streaming_gold.Taxi"

    @property
    def quarantine(self) -> str:
        """Name of the optional table for invalid messages rejected by the bronze hop."""
        return f"{self.bronze}Quarantine"

    @property
    def carried(self) -> str:
        """Name of the optional table of carried-forward totals for rows removed from silver."""
        return f"{self.gold}Carried"


class Layers:
    """The bronze, silver and gold tables, each created with its namespace on first access."""

    def __init__(self, workspace: Workspace, names: LayerNames | None = None):
        self.workspace = workspace
        self.names = names or LayerNames()

    @cached_property
    def bronze(self) -> AppendTable:
        """Raw trips, one row per message."""
        return self.workspace.append_table(
            self.names.bronze, schemas.BRONZE, awaits_reader=True
        )

    @cached_property
    def silver(self) -> AppendTable:
        """Conformed trips, one row per message, partitioned by ingestion date for retention."""
        return self.workspace.append_table(
            self.names.silver, schemas.SILVER, "ingestion_Date", awaits_reader=True
        )

    @cached_property
    def gold(self) -> SnapshotTable:
        """Aggregated totals, one row per vendor."""
        return self.workspace.snapshot_table(self.names.gold, schemas.GOLD)

    @cached_property
    def quarantine(self) -> AppendTable:
        """Invalid messages, with their original bytes preserved."""
        return self.workspace.append_table(self.names.quarantine, schemas.QUARANTINE)

    @cached_property
    def carried(self) -> SnapshotTable:
        """Carried-forward totals, added to the gold stream's running totals after a state reset."""
        return self.workspace.snapshot_table(self.names.carried, schemas.GOLD)

    def tables(self) -> dict[str, Table]:
        """Return all three tables keyed by layer, in pipeline order."""
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}

    def require_idle(self) -> None:
        """Raise an error if any hop is running in this session."""
        for table in self.tables().values():
            table.require_idle()

    def purge(self) -> None:
        """Truncate all three tables without resetting the streams.

        Checkpoints are preserved, so no message is reprocessed, and the next gold micro-batch
        restores totals that include any purged rows it had already aggregated.
        """
        for table in self.tables().values():
            table.purge()


def set_up_layers(workspace: Workspace, names: LayerNames | None = None) -> Layers:
    """Create any missing namespaces and tables, preserving existing data."""
    layers = Layers(workspace, names)
    layers.tables()
    return layers
