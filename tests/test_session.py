"""Session helpers: partition sizing and the shared checkpoint folder."""

from __future__ import annotations

from crashlens.session import RECOMMENDED_CONF, checkpoint_dir, shared_folder, shuffle_partitions_for


def test_partitions_follow_input_size():
    gib = 1024 ** 3
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(100 * 1024 * gib) == 409_600
    assert shuffle_partitions_for(10 * gib, target_bytes=gib, minimum=1) == 10


def test_shared_folder_comes_from_the_session(spark):
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert shared_folder(spark) == named
    assert checkpoint_dir(spark) == named


def test_recommended_settings_keep_the_ui_off_and_adaptive_on():
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
