"""Task and bucket counts scale with input size, keeping task and bucket sizes bounded."""

import pytest

from claimworks.plans import layout, warehouse
from claimworks.session import (
    bounded_task_settings,
    shuffle_partitions,
    temporary_settings,
)
from claimworks.sources import storage

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.mark.parametrize("size", [2 << 30, 100 << 30])
def test_bucket_size_stays_bounded_as_input_grows(spark, monkeypatch, size):
    monkeypatch.setattr(storage, "size_in_bytes", lambda *_: size)
    assert size / layout.buckets_for(spark, "lines") <= 32 << 20


def test_load_scales_partitions_with_extract_size(spark, tmp_path, monkeypatch):
    def capture_settings_and_abort(*_):
        captured_settings.extend(
            [
                shuffle_partitions(spark),
                spark.conf.get(MAX_PARTITION_BYTES_KEY),
                spark.conf.get(ADVISORY_PARTITION_SIZE_KEY),
            ]
        )
        raise InterruptedError

    captured_settings = []
    original_partitions = shuffle_partitions(spark)
    monkeypatch.setattr(storage, "size_in_bytes", lambda *_: 20 << 30)
    monkeypatch.setattr(warehouse, "stage_extracts", capture_settings_and_abort)
    with pytest.raises(InterruptedError):
        warehouse.load_warehouse(spark, str(tmp_path), str(tmp_path / "star"))
    assert captured_settings == [640, str(32 << 20), str(16 << 20)]
    assert (
        shuffle_partitions(spark) == original_partitions
        and spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
    )


def test_preserves_session_settings_that_produce_smaller_tasks(spark):
    original_partitions = shuffle_partitions(spark)
    with temporary_settings(
        spark, {MAX_PARTITION_BYTES_KEY: "1m", ADVISORY_PARTITION_SIZE_KEY: "16k"}
    ), bounded_task_settings(spark, 1):
        assert [
            spark.conf.get(MAX_PARTITION_BYTES_KEY),
            spark.conf.get(ADVISORY_PARTITION_SIZE_KEY),
        ] == [str(1 << 20), str(16 << 10)]
        assert shuffle_partitions(spark) == original_partitions
