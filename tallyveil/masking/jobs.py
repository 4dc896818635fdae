"""Jobs that tag, mask, publish and audit personal data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallyveil.functions.masks import REDACTED
from tallyveil.masking import audits
from tallyveil.masking.declared import find_declaration_problems, declared_annotations
from tallyveil.masking.policies import (
    CLEARANCE_ROLES,
    DATE_AND_AMOUNT_POLICIES,
    LEVEL_1,
    LEVEL_2,
    LOWER_ROLES,
    MASK_ANONYMOUS,
    MASK_HASH,
    MASK_LAST_FOUR,
    PHONE_POLICIES,
    UNCLEARED_ROLE,
)
from tallyveil.masking.publish import (
    publish_copies,
    publish_to_granted_roles,
    publish_views,
    role_area,
    set_tags,
    write_with_view,
)
from tallyveil.masking.reads import mask_for_each_role, mask_for_role
from tallyveil.models.address import (
    ADDRESS_ANNOTATIONS,
    ADDRESS_COLUMNS,
    ADDRESS_SEED,
    address_table,
    load_archived_seed,
    mask_addresses_for_uncleared_role,
)
from tallyveil.models.project import ADDRESS_MODEL, FACT, sales_models
from tallyveil.operators.frames import labelled, union_all
from tallyveil.operators.joins import skew_join
from tallyveil.plans.build import build
from tallyveil.sources.seed import seed_rows
from tallyveil.sources.tables import ADDRESS_TEXT_COLUMNS, Sources
from tallyveil.storage.annotations import Annotations, Tag
from tallyveil.storage.target import Target

PLACE = ("prefecture", "city")

PHONE_TAGS = Annotations(
    tags=dict.fromkeys(("tel", "fax"), Tag(LEVEL_2, MASK_LAST_FOUR))
)

FACT_TAGS = {
    "customer_name": Tag(LEVEL_1, MASK_HASH),
    "order_date": Tag(LEVEL_1, MASK_ANONYMOUS),
    "net_sales_amount": Tag(LEVEL_2, MASK_ANONYMOUS),
}
TAGGED_FACT = replace(FACT, annotations=replace(FACT.annotations, tags=FACT_TAGS))

REVISED_ADDRESS_TAGS = {
    "country": Tag(LEVEL_1, MASK_ANONYMOUS),
    "zip": Tag(LEVEL_2, MASK_HASH),
    "prefecture": None,
    "city": Tag(LEVEL_2, MASK_HASH),
}


def mask_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudonymise prefecture and city with a deterministic hash."""
    return mask_addresses_for_uncleared_role(_read_addresses(spark, source_dir)).select(
        "account_id", *PLACE
    )


def mask_anonymous(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anonymise postal code, house number and phone numbers."""
    masked_df = mask_addresses_for_uncleared_role(_read_addresses(spark, source_dir))
    return masked_df.select("account_id", "zip", "address", "tel", "fax")


def policy_level_1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview level 1 hashing and redaction of the city column for each clearance role."""
    addresses = _read_addresses(spark, source_dir)
    return audits.preview_tag(addresses, "account_id", "city", LEVEL_1, CLEARANCE_ROLES)


def policy_level_2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview level 2 hashing and redaction of phone numbers for roles at and below that level."""
    roles = ("SECURE_LEVEL_1", "SECURE_LEVEL_2", "DEVELOPER")
    return audits.preview_tag(
        _read_addresses(spark, source_dir), "account_id", "tel", LEVEL_2, roles
    )


def address_publish(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Load the seed, build the tagged address table and publish a copy per clearance level."""
    target = target or Target.scratch(spark)
    sources = Sources(spark, source_dir)
    load_archived_seed(sources, target)
    build(sources, target, select=[ADDRESS_MODEL.name])
    copies = publish_copies(target, ADDRESS_MODEL.relation, CLEARANCE_ROLES)
    return union_all(labelled(df, reader_role=role) for role, df in copies.items())


def tagged_write(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Rebuild the address table as declared in ``model_columns`` and report its stored annotations.

    If the table does not exist, it is created first, so the report always shows the annotations
    that persist after a rebuild.
    """
    target = target or Target.scratch(spark)
    sources = Sources(spark, source_dir)
    table_name = ADDRESS_MODEL.relation
    annotations = _declared(sources)
    addresses = sources.read("address").select(*ADDRESS_COLUMNS)
    if not target.has(table_name):
        target.write_table(table_name, addresses, annotations)
    write_with_view(target, table_name, addresses, annotations)
    return audits.annotation_report(target.read(table_name))


def tag_declaration_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every declared masking tag against the allowed names, values and column types."""
    return find_declaration_problems(Sources(spark, source_dir).read("model_columns"))


def masked_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mask the addresses for the two lower clearance roles using the declared column tags."""
    sources = Sources(spark, source_dir)
    tagged_df = _declared(sources).apply(
        sources.read("address").select(*ADDRESS_COLUMNS)
    )
    return mask_for_each_role(tagged_df, LOWER_ROLES)


def masked_hash_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join masked addresses to masked seed row counts on hashed prefecture and city.

    The seed is pre-aggregated by join key to avoid fan-out on common locations.
    """
    sources = Sources(spark, source_dir)
    seed_counts = (
        _read_masked_seed(sources).groupBy(*PLACE).agg(count("*").alias("seed_rows"))
    )
    addresses = mask_addresses_for_uncleared_role(sources.read("address")).select(
        "account_id", *PLACE
    )
    return skew_join(addresses, seed_counts, PLACE)


def mask_added_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mask the addresses under policies extended to show the last four digits of phone numbers."""
    tagged_df = PHONE_TAGS.apply(address_table(_read_addresses(spark, source_dir)))
    return mask_for_role(tagged_df, UNCLEARED_ROLE, PHONE_POLICIES)


def mask_numbers_and_dates(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Publish the order fact to uncleared readers, hashing names and generalising dates and amounts.

    The tags and policies are persisted in the target, so later builds and publishes apply them too.
    """
    target = target or Target.scratch(spark)
    target.add_policies(DATE_AND_AMOUNT_POLICIES)
    TAGGED_FACT.write(target, sales_models(spark, source_dir))
    published_df = publish_copies(target, FACT.relation, [UNCLEARED_ROLE])[
        UNCLEARED_ROLE
    ]
    return published_df.select(
        "order_key", "customer_name", "region_name", "order_date", "net_sales_amount"
    )


def masked_column_visibility(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Publish an address view per role and audit the visibility of each column."""
    target = target or Target.scratch(spark)
    table_name = ADDRESS_MODEL.relation
    plaintext_df = target.store(
        table_name,
        address_table(_read_addresses(spark, source_dir)),
        ADDRESS_ANNOTATIONS,
    )
    views = publish_views(target, table_name, CLEARANCE_ROLES)
    return audits.column_visibility(
        plaintext_df, views, ADDRESS_TEXT_COLUMNS, target.policies
    )


def retag_published_views(
    spark: SparkSession,
    source_dir: str,
    target: Target | None = None,
    changes: Mapping[str, Tag | None] = REVISED_ADDRESS_TAGS,
) -> DataFrame:
    """Publish address views for the lower roles, update the table's tags, and read the views."""
    target = target or Target.scratch(spark)
    table_name = ADDRESS_MODEL.relation
    target.write_table(
        table_name,
        address_table(_read_addresses(spark, source_dir)),
        ADDRESS_ANNOTATIONS,
    )
    publish_views(target, table_name, LOWER_ROLES)
    set_tags(target, table_name, changes)
    return union_all(
        labelled(
            spark.table(role_area(target, role).qualified(table_name)), reader_role=role
        )
        for role in LOWER_ROLES
    )


def publish_by_grants(
    spark: SparkSession, source_dir: str, target: Target | None = None
) -> DataFrame:
    """Publish addresses at each role's inherited clearance and report row and masked value counts."""
    target = target or Target.scratch(spark)
    sources = Sources(spark, source_dir)
    table_name = ADDRESS_MODEL.relation
    target.write_table(
        table_name, address_table(sources.read("address")), ADDRESS_ANNOTATIONS
    )
    role_clearances = publish_to_granted_roles(
        target, table_name, sources.read("role_grants")
    )
    count_exprs = (
        count("*").alias("row_count"),
        count_if(col("city").rlike(r"\A[0-9a-f]{64}\z")).alias("hashed_cities"),
        count_if(col("tel") == REDACTED).alias("starred_tels"),
    )
    counts_by_clearance = union_all(
        labelled(
            role_area(target, role).read(table_name).agg(*count_exprs), clearance=level
        )
        for role, level in CLEARANCE_ROLES.items()
    )
    return skew_join(role_clearances, counts_by_clearance, "clearance", "left").fillna(
        0
    )


def masked_group_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count accounts per hashed location and flag groups small enough to risk re-identification."""
    masked_df = mask_addresses_for_uncleared_role(_read_addresses(spark, source_dir))
    return audits.group_sizes(masked_df, ("country", *PLACE))


def hash_exposure_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much hashed address data a dictionary attack using the seed could recover."""
    sources = Sources(spark, source_dir)
    masked_df = mask_addresses_for_uncleared_role(sources.read("address"))
    return audits.hash_exposure(
        masked_df, _read_masked_seed(sources), PLACE, by="country"
    )


def _read_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).read("address")


def _read_masked_seed(sources: Sources) -> DataFrame:
    return mask_addresses_for_uncleared_role(
        seed_rows(sources.read("address_csv_lines"), ADDRESS_SEED)
    )


def _declared(sources: Sources) -> Annotations:
    return declared_annotations(
        sources.read("model_columns"), ADDRESS_MODEL.name, ADDRESS_COLUMNS
    )
