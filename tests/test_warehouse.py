"""Test warehouse commits, retries, checkpoint paths, surrogate keys and fingerprints."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from pricehouse.errors import ConcurrentCommitError, EmptyInputError
from pricehouse.operators.keys import fingerprint, with_surrogate_keys
from pricehouse.plans.retries import with_retries
from pricehouse.sources import storage
from pricehouse.sources.tables import create_literal_df
from pricehouse.sources.warehouse import Warehouse
from tests.support import values


def test_batch_is_visible_to_readers_only_after_commit(spark, target):
    warehouse = Warehouse(spark, target)
    first_snapshot = warehouse.apply(lambda batch: batch.append("a", spark.range(2)))

    def write_batch(batch):
        batch.replace("a", spark.range(5, 6))
        batch.append("b", spark.range(0))
        assert values(batch.table("a"), "id") == [5]
        assert values(warehouse.table("a"), "id") == [0, 1]
        assert not warehouse.snapshot().has_table("b")

    warehouse.apply(write_batch)
    assert values(warehouse.table("a"), "id") == [5]
    assert values(warehouse.table("b"), "id") == []
    assert values(first_snapshot.table("a"), "id") == [0, 1]
    assert warehouse.unused_folders() == first_snapshot.commit.folders["a"]


def test_snapshot_resolves_latest_commit(spark, target):
    warehouse = Warehouse(spark, target)
    for commit_number in range(20):
        assert warehouse.snapshot().commit.number == commit_number
        warehouse.apply(lambda batch: None)


def test_committed_batch_id_returns_original_snapshot_without_rerunning(spark, target):
    warehouse = Warehouse(spark, target)
    for batch_id in ("one", "two"):
        warehouse.apply(lambda batch: batch.append("a", spark.range(1)), batch_id)
    write_batch = mock.Mock()
    assert warehouse.apply(write_batch, "one").table("a").count() == 1
    write_batch.assert_not_called()


def test_commit_fails_on_concurrent_write_conflict(spark, target):
    warehouse = Warehouse(spark, target)

    def write_with_conflict(batch):
        batch.append("a", spark.range(1))
        warehouse.apply(
            lambda concurrent_batch: concurrent_batch.append("a", spark.range(7, 8))
        )

    with pytest.raises(ConcurrentCommitError):
        warehouse.apply(write_with_conflict)
    assert values(warehouse.table("a"), "id") == [7]


def test_retries_transient_failures_twice_but_not_input_errors():
    assert with_retries(mock.Mock(side_effect=[OSError, OSError, "done"])) == "done"
    with pytest.raises(OSError):
        with_retries(mock.Mock(side_effect=[OSError, OSError, OSError, "done"]))
    with pytest.raises(EmptyInputError):
        with_retries(mock.Mock(side_effect=[EmptyInputError, "done"]))


def test_cluster_requires_shared_checkpoint_dir():
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = "hdfs:///shared/"
    assert storage.new_checkpoint_path(session, "x").startswith(
        "hdfs:///shared/pricehouse/x-"
    )
    session.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.new_checkpoint_path(session, "x")


@pytest.mark.parametrize("partitions", [1, 13, 2000])
def test_new_surrogate_keys_are_unique_and_exceed_existing_keys(spark, partitions):
    skewed_df = spark.range(0, 5000, numPartitions=partitions).filter(
        F.col("id") % 1000 < 300
    )
    df = skewed_df.selectExpr("if(id <= 41, id, NULL) AS key")
    keys = values(with_surrogate_keys(df, "key", after=41), "key")
    assert len(set(keys)) == 1500 and keys[:42] == list(range(42))


def test_fingerprint_depends_on_content_not_row_order(spark):
    def fingerprint_rows(*rows):
        return fingerprint(
            create_literal_df(spark, [*rows, (0, 0)], "a long, b long").repartition(3)
        )

    original = fingerprint_rows((1, None), (2, 2))
    assert fingerprint_rows((2, 2), (1, None)) == original
    assert fingerprint_rows((None, 1), (2, 2)) != original
    assert fingerprint_rows((1, None), (2, 2), (2, 2)) != original
