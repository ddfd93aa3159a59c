"""Tables written between the stages of a job."""

from __future__ import annotations

import glob
import tempfile
import time

from comunalytics.operators.common import materialize


def test_written_tables_leave_no_shuffle_files(spark):
    files = lambda: set(glob.glob(f"{tempfile.gettempdir()}/blockmgr-*/*/shuffle_*"))
    before = files()
    materialize(spark.range(20_000).repartition(4, "id"))
    for _ in range(50):  # they are deleted in the background
        if not files() - before:
            break
        time.sleep(0.2)
    assert not files() - before


def test_written_tables_are_compressed_well(spark):
    files = materialize(spark.range(1000)).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)
