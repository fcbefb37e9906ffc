"""Test harness for a small input feed and its bronze, silver and gold layers."""

from __future__ import annotations

from pathlib import Path

from farelake.medallion.hops import run_medallion_pipeline
from farelake.medallion.inspection import count_rows_by_layer
from farelake.medallion.layers import Layers
from farelake.sources.datasets import stream_dataset
from farelake.storage.folders import unique_name
from farelake.storage.workspace import Workspace
from tests.support import append_input_file, message


class LakeHarness:
    """An input directory and its medallion layers, with a helper to send (vendor, amount) messages."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.workspace = Workspace(
            spark, str(folder / "lake"), suffix=f"_{unique_name()}"
        )
        self.send()

    @property
    def layers(self) -> Layers:
        return Layers(self.workspace)

    def send(self, *trips: tuple[str, float]) -> None:
        bodies = (
            {"vendorID": vendor, "totalAmount": total, "extra": 1}
            for vendor, total in trips
        )
        append_input_file(self.folder, "trip_messages", map(message, bodies))

    def feed(self, **options):
        return stream_dataset(self.spark, str(self.folder), "trip_messages", **options)

    def run(self, **options):
        return run_medallion_pipeline(self.feed(), self.workspace, **options)

    def state(self) -> tuple[int, int, dict]:
        layers = self.layers
        counts = count_rows_by_layer(layers)
        gold_df = layers.gold.read().select("vendor_id", "total_amount_per_vendor")
        return counts["bronze"], counts["silver"], dict(gold_df.collect())

    def checkpoint_of(self, layer: str) -> Path:
        table = self.layers.tables()[layer]
        return Path(self.workspace.checkpoint(table)) / table.writer()
