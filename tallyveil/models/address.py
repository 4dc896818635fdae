"""The address seed and the tagged table built from it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tallyveil.masking.policies import (
    LEVEL_1,
    LEVEL_2,
    MASK_ANONYMOUS,
    MASK_HASH,
    UNCLEARED_ROLE,
)
from tallyveil.masking.reads import mask_for_role
from tallyveil.session import run_concurrently
from tallyveil.sources import csv_files
from tallyveil.sources.seed import Seed, quarantine_rejects, seed_rows
from tallyveil.sources.tables import ADDRESS_TEXT_COLUMNS, Sources
from tallyveil.storage.annotations import Annotations, Tag
from tallyveil.storage.target import Target

ADDRESS_COLUMNS = ("account_id", *ADDRESS_TEXT_COLUMNS)

ADDRESS_ANNOTATIONS = Annotations(
    "Postal addresses and phone numbers of accounts, in plaintext and tagged for masking.",
    {
        "account_id": "The customer the address belongs to.",
        "country": "Country.",
        "zip": "Postal code.",
        "prefecture": "Prefecture.",
        "city": "City, ward, town or village.",
        "address": "House number, with its leading zeros.",
        "tel": "Telephone number.",
        "fax": "Fax number.",
    },
    {
        "zip": Tag(LEVEL_2, MASK_ANONYMOUS),
        "prefecture": Tag(LEVEL_1, MASK_HASH),
        "city": Tag(LEVEL_1, MASK_HASH),
        "address": Tag(LEVEL_2, MASK_ANONYMOUS),
        "tel": Tag(LEVEL_2, MASK_ANONYMOUS),
        "fax": Tag(LEVEL_2, MASK_ANONYMOUS),
    },
)

# Apply the same tags to the seed so that it cannot be used to bypass masking.
ADDRESS_SEED = Seed(
    "raw_address",
    {"account_id": "unsigned", **dict.fromkeys(ADDRESS_TEXT_COLUMNS, "string")},
    replace(ADDRESS_ANNOTATIONS, description="Addresses as loaded from CSV."),
)

# Read house numbers as strings to preserve leading zeros.
ADDRESS_TYPE_OVERRIDES = {"address": "string"}


def load_archived_seed(
    sources: Sources, target: Target, seed: Seed = ADDRESS_SEED
) -> DataFrame:
    """Write the archived address lines to CSV files in the target and load them as a seed.

    Rejected records are quarantined with their original file and line number from the archive.
    """
    archive_df = sources.read("address_csv_lines")
    seed_dir = target.files.new_folder(f"{target.folder}/_seed_files")

    def stage_and_load() -> DataFrame:
        csv_files.write_lines(archive_df, seed_dir, seed.header)
        lines = csv_files.read_records(target.spark, seed_dir, seed.header)
        return target.store(seed.name, seed_rows(lines, seed), seed.annotations)

    seed_df, _ = run_concurrently(
        target.spark,
        stage_and_load,
        lambda: quarantine_rejects(archive_df, seed, target),
    )
    return seed_df


def address_table(addresses: DataFrame) -> DataFrame:
    """Select the eight address columns and attach their descriptions and masking tags."""
    return ADDRESS_ANNOTATIONS.apply(addresses.select(*ADDRESS_COLUMNS))


def mask_addresses_for_uncleared_role(addresses: DataFrame) -> DataFrame:
    """Tag the address columns and mask them for a reader without clearance."""
    return mask_for_role(ADDRESS_ANNOTATIONS.apply(addresses), UNCLEARED_ROLE)
