"""Settings sized to the input."""

from __future__ import annotations

from jobsift import tuning

GIB = 1024**3


def test_partitions_scale_with_input_within_bounds():
    assert tuning.shuffle_partitions_for(0) == tuning.MIN_PARTITIONS
    assert tuning.shuffle_partitions_for(100 * GIB) == 1200
    assert tuning.shuffle_partitions_for(100 * 1024 * GIB) == 100 * 1024 * GIB * tuning.EXPANSION // tuning.TARGET_PARTITION_BYTES


def test_settings_measure_the_folder(spark, sf001):
    size = tuning.input_bytes(spark, sf001)
    assert size > 0
    settings = tuning.settings_for(size)
    assert settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == str(tuning.MIN_PARTITIONS)
    assert settings["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 * 1024)


def test_tune_for_input_applies_settings(spark, sf001):
    keys = list(tuning.settings_for(0))
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        applied = tuning.tune_for_input(spark, sf001)
        for key, value in applied.items():
            assert spark.conf.get(key) == value
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
