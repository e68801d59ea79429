"""Write input tables in batches to simulate files arriving at a streaming source."""

import os
from pathlib import Path

import pyarrow.parquet as pq

from transitlake.sources.inputs import table_path

NUM_INPUT_BATCHES = 2


def write_input_batch(source_dir: str, target_dir: Path, batch_index: int) -> None:
    """Copy one batch of each streaming table, plus the full stop table in the first batch.

    Polls and topic records arrive in any order. Updates arrive in `seq` order, and each batch
    redelivers all earlier updates. Files after the first batch have their modification time
    backdated by decades, as can happen in a backfill.
    """
    for name in (
        "feed_snapshots",
        "trip_topic",
        "timetable_topic",
        "trip_updates",
        "stored_stops",
    ):
        table = pq.read_table(table_path(source_dir, name))
        if name == "trip_updates":
            table = table.sort_by("seq")
            table = table.slice(
                0, len(table) * (batch_index + 2) // (NUM_INPUT_BATCHES + 1)
            )
        elif name != "stored_stops":
            table = table.take(list(range(batch_index, len(table), NUM_INPUT_BATCHES)))
        elif batch_index > 0:
            continue
        table_dir = Path(table_path(target_dir, name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, table_dir / f"landing-{batch_index}.parquet")
        if batch_index > 0:
            os.utime(table_dir / f"landing-{batch_index}.parquet", (1, 1))
