from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from onblock.schema import ARRIVALS_SCHEMA
from onblock.streaming.runner import run_available_now, watch_folder
from tests.samples import make_arrow_table


class StreamHarness:
    """Run a streaming job one input file at a time, restarting from its checkpoint for each."""

    def __init__(self, spark, root: Path, job, schema=ARRIVALS_SCHEMA):
        self.target = str(root / "target")
        self._spark, self._schema = spark, schema
        self._landing = root / "landing"
        self._checkpoint = root / "checkpoint"
        self._landing.mkdir()
        self._writer = job(watch_folder(spark, str(self._landing), schema), self.target)

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self._schema, list(rows)),
            self._landing / f"{uuid4()}.parquet",
        )
        return run_available_now(self._spark, self._writer, str(self._checkpoint))

    def crash(self):
        """Simulate a crash between the last micro-batch's sink write and its checkpoint commit."""
        commits_dir = self._checkpoint / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed_for(spark, tmp_path):
    return lambda job, schema=ARRIVALS_SCHEMA: StreamHarness(
        spark, tmp_path, job, schema
    )
