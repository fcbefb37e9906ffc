"""Track the streaming consumers of a table and their progress.

A stream writes a registration file to the folder of each table it reads. Table maintenance uses
these files to preserve unconsumed rows. On restart, a stream checks its own registration to detect
whether the table was overwritten in the meantime, which would cause double counting.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from farelake.storage.folders import Folder
from farelake.storage.tables import get_writer_id

READERS_FOLDER = "_readers"


@dataclass(frozen=True)
class TableConsumer:
    """A stream with id `writer` that consumes a source table and writes table `name` in `folder`.

    `source` is the source table's index among the stream's sources, and `generation` is that
    table's generation when the stream first started.
    """

    name: str
    folder: str
    writer: str
    checkpoint: str
    source: int
    generation: int

    def register(self, table_dir: Folder) -> int:
        """Register this consumer if needed, and return the generation it is registered with."""
        registration_file = table_dir / READERS_FOLDER / f"{self.writer}-{self.source}"
        if not registration_file.exists():
            registration_file.write_text(json.dumps(asdict(self)))
        return json.loads(registration_file.read_text())["generation"]

    def files_passed(self, spark: SparkSession) -> DataFrame:
        """Return each input `file` of the stream's committed batches, read from its checkpoint."""
        checkpoint = Folder(spark, self.checkpoint)
        committed_ids = [int(name) for name in checkpoint / "commits" if name.isdigit()]
        offset_log = checkpoint / "offsets" / str(max(committed_ids, default=-1))
        # Offset log format: version, metadata, then one line per source (`-` if no offset yet).
        line = (
            offset_log.read_text().splitlines()[2 + self.source]
            if offset_log.exists()
            else "-"
        )
        log_paths = [] if line == "-" else [f"{checkpoint.uri}/sources/{self.source}"]
        last_offset = json.loads(line)["logOffset"] if log_paths else -1
        entries_df = spark.read.schema("path string, batchId long").json(log_paths)
        return entries_df.filter(col("batchId") <= last_offset).select(
            relative_file_path("path")
        )


def relative_file_path(path: str) -> Column:
    """Return a data file's path relative to its table folder, aliased as `file`."""
    return substring_index(path, "/", -3).alias("file")


def get_table_consumers(table_dir: Folder) -> set[TableConsumer]:
    """Return a table's registered consumers, excluding streams that have been superseded."""
    registry = table_dir / READERS_FOLDER
    consumers = (
        TableConsumer(**json.loads((registry / name).read_text()))
        for name in registry
        if name[0] != "_"
    )
    return {
        c
        for c in consumers
        if get_writer_id(Folder(table_dir.spark, c.folder)) == c.writer
    }


def get_source_tables(stream: DataFrame) -> dict[int, Folder]:
    """Return the folders of a stream's source tables, keyed by source index."""
    leaves = stream._jdf.queryExecution().analyzed().collectLeaves().distinct()
    sources = (
        leaf for leaf in map(leaves.apply, range(leaves.size())) if leaf.isStreaming()
    )
    table_dirs = {}
    for index, source in enumerate(sources):
        name = source.sourceName() if source.nodeName() == "StreamingRelation" else ""
        if path_match := re.fullmatch(r"FileSource\[(.*)\]", name):
            folder = Folder(stream.sparkSession, path_match[1])
            if (folder / READERS_FOLDER).exists():
                table_dirs[index] = folder
    return table_dirs
