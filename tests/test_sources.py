"""Round-trip tests for CSV, database and versioned table storage."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from claimworks import schema
from claimworks.sources import storage
from claimworks.sources.versioned import VersionedTable
from tests.helpers import make_df, table, values

LOADED_AT = datetime(2026, 2, 3, 4, 5, 6)

# Synthetic strings that exercise CSV parsing edge cases.
EDGE_CASE_TEXTS = [
    "00192",
    " a ",
    "a,b",
    '"',
    'x\\"y',
    "\\",
    "a\r\nb",
    "\r",
    "\n",
    "#1",
    "Null",
    "NA",
    "é😀",
]


def test_versioned_table_returns_latest_rows_before_and_after_compaction(
    spark, tmp_path
):
    ddl = "v int, k int"
    versioned = VersionedTable(spark, str(tmp_path), ddl, ["k"], compact_after=3)
    assert values(versioned.read()) == []
    for step in range(5):
        versioned.upsert(
            make_df(spark, ddl, [(step, None), (None, step), (7, step + 1)])
        )
        assert set(values(versioned.read())) == {
            (step, None),
            (7, step + 1),
            *((None, k) for k in range(step + 1)),
        }
    assert len(versioned.superseded()) == 4
    with pytest.raises(ValueError, match="already past"):
        versioned.upsert(make_df(spark, ddl, []), version=2)


def test_failed_write_leaves_versioned_table_unchanged(spark, tmp_path):
    versioned = VersionedTable(spark, str(tmp_path), "id bigint", ["id"])
    versioned.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        versioned.replace(
            spark.range(99).filter(F.assert_true(F.col("id") < 90, "stopped").isNull())
        )
    assert values(versioned.read()) == [(0,), (1,)]
    versioned.replace(spark.range(1))
    assert values(versioned.read()) == [(0,)]


def test_temporary_folder_is_under_checkpoint_dir_and_deleted_on_exit(spark):
    with storage.temporary_folder(spark, "test") as temp_dir:
        storage.store(spark.range(1), temp_dir, "rows")
    assert temp_dir.startswith(spark.conf.get("spark.checkpoint.dir", ""))
    assert not storage.exists(spark, temp_dir)
