"""Tests for temporary data locations and session config restoration."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from coursepulse.operators.reuse import checkpoint
from coursepulse.session import with_defaults
from coursepulse.sinks.warehouse import Warehouse
from coursepulse.storage import shared_folder
from coursepulse.streaming.arrivals import ArrivalLog, Span


def test_checkpoints_and_default_outputs_use_shared_folder(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(shared_dir.glob("*/rdd-*")) - checkpoints_before
        and checkpointed_df.count() == 3
    )
    assert Path(Warehouse(spark).root).parent == shared_dir
    assert Warehouse(spark).root != Warehouse(spark).root


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_defaults_do_not_override_session_config_and_are_reverted(spark):
    set_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.inMemoryColumnarStorage.compressed"
    with with_defaults(spark, {set_key: "Europe/Paris", unset_key: "false"}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == (
            "Asia/Kathmandu",
            "false",
        )
    assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == (
        "Asia/Kathmandu",
        "true",
    )


def test_arrival_log_stays_small_across_retries_and_restarts():
    files = {}
    folder = Mock(read_text=files.__getitem__, write_text=files.__setitem__)
    for batch_id in range(3000):
        arrival_span = Span(10 * batch_id, 10 * batch_id + 9) if batch_id % 7 else None
        for _ in range(2):
            ArrivalLog(folder).note(batch_id, arrival_span)
    log = ArrivalLog(folder)
    assert len(files) == 2 and max(map(len, files.values())) < 2500
    assert log.before(3000) == (10, 29_999) and log.before(2999) == (10, 29_989)
    for batch_id in (1, 1500, 2900, 2999):
        overlapping_ids = list(
            log.batches_overlapping(Span(10 * batch_id, 10 * batch_id), before=3000)
        )
        assert (
            batch_id in overlapping_ids
            and len(overlapping_ids) <= 1 + (3000 - batch_id) / 4
        )
