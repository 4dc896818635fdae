"""Tests for tag- and role-based masking. All addresses and phone numbers are synthetic."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType

from tallyveil.errors import MaskingError
from tallyveil.governance.roles import mask_for_granted_role
from tallyveil.masking import jobs
from tallyveil.masking.declared import declared_annotations
from tallyveil.masking.policies import (
    CLEARANCE_ROLES,
    DATE_AND_AMOUNT_POLICIES,
    LEVEL_1,
    LEVEL_2,
    MASK_ANONYMOUS,
    MASK_HASH,
    MASK_LAST_FOUR,
    PHONE_POLICIES,
    STANDARD_POLICIES,
)
from tallyveil.masking.publish import (
    read_published,
    publish_copies,
    publish_to_granted_roles,
    publish_views,
    role_area,
    set_tags,
)
from tallyveil.masking.reads import mask_by_clearance, mask_for_role
from tallyveil.masking.sql import MASKED_FACT_SQL
from tallyveil.models.address import ADDRESS_ANNOTATIONS, address_table
from tallyveil.models.project import SALES_MODELS
from tallyveil.operators.frames import literal_frame as frame
from tallyveil.plans.build import build
from tallyveil.sources.tables import LOADED_TABLES
from tallyveil.storage.annotations import Annotations, Tag
from tallyveil.storage.target import Target
from tests.support import (
    assert_matches_sql,
    to_multiset,
    drop_catalog_entries,
    to_tuples,
)

VALUES = ["Aru", "\U00020bb7\u91ce", " ", "***", "", None]
HASHED = [value and sha256(value.encode()).hexdigest() for value in VALUES]
REDACTED = ["***", "***", "***", "***", "", "***"]


def make_tagged_df(spark, tag, values=VALUES):
    df = frame(spark, [(value,) for value in values], "`the value` string")
    return Annotations(columns={"the value": "Secret."}, tags={"the value": tag}).apply(
        df
    )


def column(df):
    return [row[0] for row in to_tuples(df)]


@pytest.mark.parametrize(
    ("role", "cleared_for"),
    [
        ("SECURE_LEVEL_0", []),
        ("SECURE_LEVEL_1", [LEVEL_1]),
        ("SECURE_LEVEL_2", [LEVEL_1, LEVEL_2]),
        ("developer", [LEVEL_1, LEVEL_2]),
        ("SysAdmin", [LEVEL_1, LEVEL_2]),
        ("SECURE_LEVEL_2 ", []),
        ("\u017fysadmin", []),
        ("unknown", []),
    ],
)
def test_tag_name_sets_clearance_and_tag_value_sets_masking_method(
    spark, role, cleared_for
):
    for tag_name in (LEVEL_1, LEVEL_2):
        for tag_value, masked_values in (
            (MASK_HASH, HASHED),
            (MASK_ANONYMOUS, REDACTED),
        ):
            result_df = mask_for_role(
                make_tagged_df(spark, Tag(tag_name, tag_value)), role
            )
            assert column(result_df) == (
                VALUES if tag_name in cleared_for else masked_values
            )


@pytest.fixture
def grants(spark):
    return spark.sql(
        """SELECT *, 'ROLE' AS grantee_type, TIMESTAMP_NTZ '2020' AS granted_at FROM VALUES
        ('secure_level_1', 'Analyst', NULL), ('ANALYST', 'LEAD', NULL),
        ('LEAD', 'FORMER', TIMESTAMP_NTZ '2021') AS grants(role_name, grantee_name, revoked_at)"""
    )


@pytest.mark.parametrize(("role", "expected"), [("lead", VALUES), ("former", HASHED)])
def test_custom_role_inherits_clearance_from_active_grants(
    spark, grants, role, expected
):
    df = make_tagged_df(spark, Tag(LEVEL_1, MASK_HASH))
    assert column(mask_for_granted_role(df, role, grants)) == expected


@pytest.mark.parametrize("role", [None, ""])
def test_masked_read_requires_role(spark, role):
    with pytest.raises(MaskingError):
        mask_for_role(make_tagged_df(spark, Tag(LEVEL_1, MASK_HASH)), role)


def test_null_clearance_is_treated_as_no_clearance(spark):
    df = make_tagged_df(spark, Tag(LEVEL_1, MASK_HASH)).withColumn(
        "level", lit(None).cast("int")
    )
    assert column(mask_by_clearance(df, "level")) == HASHED


def test_masking_is_idempotent_and_unmasked_columns_keep_tags(spark):
    df = make_tagged_df(spark, Tag(LEVEL_1, MASK_HASH))
    for role in ("DEVELOPER", "SECURE_LEVEL_0", "SECURE_LEVEL_0"):
        df = mask_for_role(df, role)
    assert column(df) == HASHED
    assert Annotations.of(df.schema) == Annotations(columns={"the value": "Secret."})


@pytest.mark.parametrize(
    "tag",
    [
        Tag("masking_policy_secure_level_3", MASK_HASH),
        Tag(None, MASK_HASH),
        Tag(LEVEL_1, "MASK_HASH"),
        Tag(LEVEL_1, None),
        Tag(LEVEL_2, MASK_LAST_FOUR),
    ],
)
def test_invalid_tag_raises_even_for_privileged_role(spark, tag):
    with pytest.raises(MaskingError):
        mask_for_role(make_tagged_df(spark, tag), "DEVELOPER")


def test_masking_method_can_be_added_but_not_redefined(spark):
    df = make_tagged_df(
        spark, Tag(LEVEL_2, MASK_LAST_FOUR), ["555-0123", "1234", "", None]
    )
    masked_df = mask_for_role(df, "SECURE_LEVEL_1", PHONE_POLICIES)
    assert column(masked_df) == ["***0123", "***", "", "***"]
    with pytest.raises(MaskingError):
        STANDARD_POLICIES.with_method(MASK_HASH, StringType, "{value}")


@pytest.mark.parametrize(
    ("value", "policies"),
    [("current_date()", STANDARD_POLICIES), ("1", DATE_AND_AMOUNT_POLICIES)],
)
def test_data_type_without_policy_raises(spark, value, policies):
    annotations = Annotations(tags={"value": Tag(LEVEL_1, MASK_ANONYMOUS)})
    with pytest.raises(MaskingError, match="no policy"):
        mask_for_role(
            annotations.apply(spark.sql(f"SELECT {value} AS value")),
            "unknown",
            policies,
        )


def test_tag_on_missing_column_raises(spark):
    with pytest.raises(MaskingError, match="phone"):
        Annotations(tags={"phone": Tag(LEVEL_1, MASK_HASH)}).apply(spark.range(1))


@pytest.mark.parametrize(
    "declared",
    [[("tel", 2)], [("tel", 1), ("fax", 1), ("pager", 1)], [("tel", 0), ("tel", 1)]],
)
def test_ambiguous_or_unknown_column_declarations_raise(spark, declared):
    tag_config = {"meta_key": "tag", "tag_type": "masking_policy"}
    tag_config |= {"tag_name": LEVEL_1, "tag_value": MASK_HASH}
    rows = [
        ("model", name, "string", None, [tag_config] * tag_count, None)
        for name, tag_count in declared
    ]
    model_columns = frame(spark, rows, LOADED_TABLES["model_columns"].schema)
    with pytest.raises(MaskingError):
        declared_annotations(model_columns, "model", ["tel"])


@pytest.mark.parametrize("publish", [publish_copies, publish_views])
def test_queries_on_published_data_only_access_masked_values(
    spark, sources, target, publish
):
    unmasked_df = target.store(
        "address", address_table(sources.read("address")), ADDRESS_ANNOTATIONS
    )
    publish(target, "address", CLEARANCE_ROLES)
    published = publish(target, "address", CLEARANCE_ROLES)

    def has_matching_rows(role, condition):
        table_name = role_area(target, role).qualified("address")
        return not spark.sql(f"SELECT * FROM {table_name} WHERE {condition}").isEmpty()

    assert [has_matching_rows(role, "city = 'Aru'") for role in CLEARANCE_ROLES] == [
        False,
        True,
        True,
    ]
    assert [has_matching_rows(role, "tel LIKE '555%'") for role in CLEARANCE_ROLES] == [
        False,
        False,
        True,
    ]
    for role, df in published.items():
        assert to_multiset(df) == to_multiset(mask_for_role(unmasked_df, role))
        assert to_multiset(mask_for_role(df, role)) == to_multiset(df)
        assert not role_area(target, role).folder.startswith(f"{target.folder}/")


def test_declared_tags_propagate_to_rebuilt_table_files_and_view(
    spark, awkward_dir, target
):
    jobs.tagged_write(spark, awkward_dir, target)
    address_df = target.read("address")
    assert target.version("address").number == 2
    for df in (
        address_df,
        spark.read.parquet(*address_df.inputFiles()),
        target.read("address_view"),
    ):
        assert Annotations.of(df.schema).tags == {
            "country": Tag(LEVEL_2, MASK_HASH),
            "prefecture": Tag(LEVEL_1, MASK_ANONYMOUS),
            "city": Tag(LEVEL_1, MASK_HASH),
        }


def test_added_tags_and_policies_persist_after_rebuild(
    spark, sources, target, awkward_dir
):
    columns = jobs.mask_numbers_and_dates(spark, awkward_dir, target).columns
    reopened = Target(spark, target.name, target.root)
    build(sources, reopened, SALES_MODELS)
    published_df = publish_copies(reopened, "fct_orders", CLEARANCE_ROLES)[
        "SECURE_LEVEL_0"
    ]
    assert_matches_sql(published_df.select(columns), MASKED_FACT_SQL, awkward_dir)


@pytest.mark.parametrize("publish", [publish_copies, publish_views])
def test_published_data_reflects_tag_changes(spark, target, publish):
    def get_published_rows():
        return to_multiset(
            spark.table(role_area(target, "SECURE_LEVEL_0").qualified("secrets"))
        )

    untagged_df = frame(spark, [(value,) for value in VALUES], "`the value` string")
    target.write_table("secrets", untagged_df, Annotations("Secrets."))
    publish(target, "secrets", ["SECURE_LEVEL_0"])
    drop_catalog_entries(target)

    reopened = Target(spark, target.name, target.root)
    reopened.write_table(
        "secrets",
        make_tagged_df(spark, Tag(LEVEL_1, MASK_HASH)),
        Annotations("Secrets."),
    )
    assert get_published_rows() == Counter(zip(HASHED))
    files = reopened.read("secrets").inputFiles()
    set_tags(reopened, "secrets", {"the value": Tag(LEVEL_2, MASK_ANONYMOUS)})
    for invalid_tags in (
        {"the value": Tag(LEVEL_1, "hash")},
        {"the value": None, "other": None},
    ):
        with pytest.raises(MaskingError):
            set_tags(reopened, "secrets", invalid_tags)
    assert get_published_rows() == Counter(zip(REDACTED))
    set_tags(reopened, "secrets", {"the value": None})
    assert get_published_rows() == to_multiset(untagged_df)
    assert reopened.read("secrets").inputFiles() == files
    expected_annotations = Annotations("Secrets.", {"the value": "Secret."})
    assert reopened.version("secrets").annotations == expected_annotations


@pytest.mark.parametrize("publish", [publish_copies, publish_views])
def test_publishing_honours_inherited_clearance(spark, target, grants, publish):
    target.write_table(
        "secrets", make_tagged_df(spark, Tag(LEVEL_1, MASK_HASH)), Annotations()
    )
    published = publish(target, "secrets", ["lead", "former"], grants)
    assert (column(published["lead"]), column(published["former"])) == (VALUES, HASHED)


def test_role_can_read_published_data_until_grant_is_revoked(spark, target, grants):
    target.write_table(
        "secrets", make_tagged_df(spark, Tag(LEVEL_1, MASK_HASH)), Annotations()
    )
    publish_to_granted_roles(target, "secrets", grants)
    assert column(read_published(target, "secrets", "Lead")) == VALUES

    publish_to_granted_roles(target, "secrets", grants.filter("grantee_name <> 'LEAD'"))
    assert column(read_published(target, "secrets", "analyst")) == VALUES
    for role in ("lead", "former", "unknown"):
        with pytest.raises(MaskingError, match="no clearance"):
            read_published(target, "secrets", role)


def test_rebuild_can_tighten_tag_but_not_weaken_it(spark, target):
    def rebuild_with_tag(*tag_args):
        target.write_table(
            "secrets", make_tagged_df(spark, Tag(*tag_args)), Annotations()
        )
        return target.version("secrets").annotations.tags["the value"]

    assert rebuild_with_tag(LEVEL_1, MASK_ANONYMOUS) == (LEVEL_1, MASK_ANONYMOUS)
    assert rebuild_with_tag(LEVEL_2, MASK_HASH) == (LEVEL_2, MASK_ANONYMOUS)
    assert rebuild_with_tag(LEVEL_1, MASK_HASH) == (LEVEL_2, MASK_ANONYMOUS)
