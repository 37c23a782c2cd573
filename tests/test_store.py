from pathlib import Path

import pytest
from starcast.sources.store import Store
from tests.support import collect_tuples


def test_publish_overwrites_data_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    store = Store(spark, str(tmp_path))
    store.publish(rows=spark.range(3))
    store.publish(rows=spark.range(5, 6))
    assert collect_tuples(store.read("rows")) == [(5,)]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_interrupted_version_is_rolled_back(spark, output):
    store = Store(spark, output)
    store.publish(rows=spark.range(1))
    with pytest.raises(InterruptedError), store.new_version() as version:
        version.write("rows", spark.range(7, 9))
        raise InterruptedError
    assert collect_tuples(store.read("rows")) == [(0,)]
    assert not Path(version.path).exists()


def test_failed_expose_preserves_existing_data_at_stable_path(spark, output):
    store = Store(spark, output)
    store.publish(rows=spark.range(1))
    stable_path = store.expose(store.current(), "rows")
    store.publish(other=spark.range(5))
    with pytest.raises(Exception, match="rows"):
        store.expose(store.current(), "rows")
    assert collect_tuples(spark.read.parquet(stable_path)) == [(0,)]


def test_reading_empty_store_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        Store(spark, output).read("rows")


def test_resume_builds_stage_once_per_label(spark, output):
    built_stages = []
    stages = [
        Store(spark, output).resume(label, built_stages.append)
        for label in ("one", "two", "one")
    ]
    assert built_stages == stages[:2]
    assert stages[2] == stages[0]
