"""Tests for target tables and views: overwrites, descriptions, tags and atomic writes."""

import os
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import rand

from tallyveil.errors import (
    MaskingError,
    MissingRelationError,
    PublishError,
    TallyveilError,
)
from tallyveil.masking.policies import LEVEL_1, MASK_HASH
from tallyveil.operators.frames import literal_frame as frame
from tallyveil.storage.annotations import Annotations, Tag
from tallyveil.storage.scratch import materialize, get_checkpoint_dir
from tallyveil.storage.target import Target
from tallyveil.storage.versions import NULL_PARTITION
from tests.support import to_multiset, with_failing_row, drop_catalog_entries, to_tuples

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
SPECIAL_CHAR_ANNOTATIONS = Annotations(
    "It's a `table` of ${env:HOME}\\",
    {"month": "Ends in a backslash\\", "name": "Two\nlines"},
    {"name": Tag(LEVEL_1, MASK_HASH)},
)


def people(spark, *rows):
    return frame(spark, list(rows), "month date, name string")


def test_rerun_overwrites_data_and_schema(spark, target):
    target.write_table("things", spark.range(3), Annotations("First."))
    target.write_table("things", people(spark, (JANUARY, "a")), Annotations("Second."))
    for df in (target.read("things"), spark.table(target.qualified("things"))):
        assert to_tuples(df) == [(JANUARY, "a")]
    assert spark.catalog.getTable(target.qualified("things")).description == "Second."


def test_failed_write_preserves_previous_version(spark, target):
    target.write_table("things", spark.range(3), Annotations("Good."))
    with pytest.raises(Exception, match="planned failure"):
        target.write_table(
            "things", with_failing_row(spark.range(100)), Annotations("Bad.")
        )
    assert (
        target.read("things").count()
        == spark.table(target.qualified("things")).count()
        == 3
    )
    assert target.version("things").annotations.description == "Good."


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, target):
    before_df = target.store("things", spark.range(3), Annotations())
    after_df = target.store("things", before_df.filter("id > 0"), Annotations())
    assert (before_df.count(), after_df.count()) == (3, 2)
    (superseded_folder,) = target.superseded_folders("things")
    assert all(Path(superseded_folder).name in path for path in before_df.inputFiles())


@pytest.mark.parametrize("partition_by", [[], ["month"]])
def test_annotations_are_restored_to_catalog_in_new_session(
    spark, tmp_path, partition_by
):
    target = Target(
        spark, f"annotated_{len(partition_by)}", str(tmp_path / "with space")
    )
    target.write_table(
        "people",
        people(spark, (JANUARY, "a"), (None, "b")),
        SPECIAL_CHAR_ANNOTATIONS,
        partition_by,
    )
    target.publish_view(
        "everyone",
        f"SELECT month, name FROM {target.qualified('people')}",
        SPECIAL_CHAR_ANNOTATIONS,
    )
    drop_catalog_entries(target)

    reopened = Target(spark, target.name, target.root)
    assert reopened.relations() == ["everyone", "people"]
    for name in reopened.relations():
        assert (
            Annotations.of(
                reopened.read(name).schema, SPECIAL_CHAR_ANNOTATIONS.description
            )
            == SPECIAL_CHAR_ANNOTATIONS
        )
        qualified_name = reopened.qualified(name)
        assert spark.table(qualified_name).count() == 2
        assert (
            spark.catalog.getTable(qualified_name).description
            == SPECIAL_CHAR_ANNOTATIONS.description
        )
        columns = spark.catalog.listColumns(qualified_name)
        assert {
            column.name: column.description for column in columns
        } == SPECIAL_CHAR_ANNOTATIONS.columns
    drop_catalog_entries(reopened)


def test_replace_partitions_does_not_rewrite_other_partitions(spark, target):
    initial_df = people(spark, (JANUARY, "a"), (FEBRUARY, "b"), (None, "c"))
    target.write_table("people", initial_df, SPECIAL_CHAR_ANNOTATIONS, ["month"])
    january_files = target.read("people", {"2024-01-01"}).inputFiles()

    updates_df = people(spark, (FEBRUARY, "x"), (MARCH, "y"))
    target.replace_partitions("people", updates_df, cleared={NULL_PARTITION})

    expected = to_multiset(people(spark, (JANUARY, "a"), (FEBRUARY, "x"), (MARCH, "y")))
    assert to_multiset(target.read("people")) == expected
    assert (
        to_multiset(spark.table(target.qualified("people")).select("month", "name"))
        == expected
    )
    assert target.read("people", {"2024-01-01"}).inputFiles() == january_files
    assert target.version("people").annotations == SPECIAL_CHAR_ANNOTATIONS
    changed_partitions = target.version("people").partitions_changed_since(
        target.version("people", 1)
    )
    assert changed_partitions == {"2024-02-01", "2024-03-01", NULL_PARTITION}
    assert len(target.superseded_folders("people")) == 2


def test_replace_partitions_rejects_unpartitioned_table(spark, target):
    target.write_table("things", spark.range(3), Annotations())
    with pytest.raises(PublishError):
        target.replace_partitions("things", spark.range(1))


def test_draft_is_hidden_from_readers_and_conflicts_with_concurrent_write(
    spark, target
):
    draft = target.draft("things", spark.range(3), Annotations())
    assert target.preview(draft).count() == 3
    with pytest.raises(MissingRelationError):
        target.read("things")
    target.write_table("things", spark.range(1), Annotations())
    with pytest.raises(PublishError):
        target.publish(draft)
    assert target.read("things").count() == 1


def test_relation_can_switch_between_table_and_view(spark, target):
    target.write_table("things", spark.range(3), Annotations())
    target.publish_view("things", "SELECT 1 AS id", Annotations())
    assert target.read("things").count() == 1
    assert target.store("things", spark.range(2), Annotations()).count() == 2


def test_does_not_drop_managed_table_created_outside_target(spark, target):
    spark.range(3).write.saveAsTable(target.qualified("theirs"))
    with pytest.raises(PublishError):
        target.write_table("theirs", spark.range(1), Annotations())
    assert spark.table(target.qualified("theirs")).count() == 3


def test_rejects_same_target_name_with_different_root(spark, target, tmp_path):
    assert Target(spark, target.name, f"{target.root}/").folder == target.folder
    with pytest.raises(PublishError, match="already in use"):
        Target(spark, target.name, str(tmp_path))


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_accepts_root_with_or_without_uri_scheme(spark, tmp_path, scheme):
    target = Target(spark, f"scheme_{len(scheme)}", f"{scheme}{tmp_path}")
    assert (
        target.area("copy").store("things", spark.range(2), Annotations()).count() == 2
    )
    assert Target(spark, target.name, str(tmp_path)).area("copy").has("things")


def test_invalid_tag_fails_before_anything_is_written(spark, tmp_path):
    target = Target(spark, "refusing", str(tmp_path))
    numeric_column_annotations = Annotations(tags={"id": Tag(LEVEL_1, MASK_HASH)})
    with pytest.raises(MaskingError):
        target.write_table("things", spark.range(3), numeric_column_annotations)
    with pytest.raises(MaskingError):
        target.publish_view("things", "SELECT 1 AS id", numeric_column_annotations)
    assert os.listdir(tmp_path / "refusing") == []


@pytest.mark.parametrize("name", ["../escape", "Upper", "a b", "x; DROP TABLE y", ""])
def test_rejects_invalid_table_names(spark, target, name):
    with pytest.raises(PublishError):
        target.write_table(name, spark.range(1), Annotations())


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(5).select(rand()), "random")
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(get_checkpoint_dir(spark) in path for path in df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(TallyveilError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
