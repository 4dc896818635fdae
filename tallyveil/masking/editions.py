"""Masked variants of a relation, kept in sync with its tags."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import TYPE_CHECKING, NamedTuple

from tallyveil.functions.text import identifier
from tallyveil.masking.reads import get_masks_for_clearance, apply_masks
from tallyveil.session import map_concurrently
from tallyveil.storage.annotations import Annotations
from tallyveil.storage.files import RecordLog

if TYPE_CHECKING:
    from tallyveil.storage.target import Target


class MaskedVariant(NamedTuple):
    """A materialized copy or a view, masked for the clearance of one area's readers."""

    clearance: int
    is_copy: bool


def get_variants(target: Target, name: str) -> dict[str, MaskedVariant]:
    """Return a relation's registered variants, keyed by area purpose."""
    registered = json.loads(_register(target, name).newest() or "{}")
    return {purpose: MaskedVariant(*variant) for purpose, variant in registered.items()}


def publish_variants(
    target: Target, name: str, variants: Mapping[str, MaskedVariant]
) -> None:
    """Publish masked variants of the relation's current rows.

    Variants are registered before they are written, so a later tag change cannot miss any.
    """
    target.version(name)
    registered = get_variants(target, name)
    if registered | variants != registered:
        _register(target, name).append(json.dumps(registered | variants))
    if not all(variant.is_copy for variant in variants.values()):
        target.attach()
    unmasked_df = target.read(name)
    metadata = target.version(name).annotations

    def write_variant(purpose: str) -> None:
        area, (clearance, is_copy) = target.area(purpose), variants[purpose]
        masks = get_masks_for_clearance(unmasked_df, clearance, target.policies)
        unmasked_tags = {
            column: tag for column, tag in metadata.tags.items() if column not in masks
        }
        variant_metadata = Annotations(
            metadata.description, metadata.columns, unmasked_tags, all_tags=True
        )
        properties = {"basis": _masking_fingerprint(target, name)}
        if is_copy:
            area.write_table(
                name,
                apply_masks(unmasked_df, masks),
                variant_metadata,
                properties=properties,
            )
        else:
            columns = ", ".join(
                f"{masks.get(column, identifier(column))} AS {identifier(column)}"
                for column in unmasked_df.columns
            )
            area.publish_view(
                name,
                f"SELECT {columns} FROM {target.qualified(name)}",
                variant_metadata,
                properties,
            )

    map_concurrently(target.spark, write_variant, variants)


def refresh_stale_variants(target: Target, name: str) -> None:
    """Republish variants built with outdated tags, columns or policies."""
    stale_variants = {
        purpose: variant
        for purpose, variant in get_variants(target, name).items()
        if target.area(purpose).properties(name).get("basis")
        != _masking_fingerprint(target, name)
    }
    if stale_variants:
        publish_variants(target, name, stale_variants)


def _masking_fingerprint(target: Target, name: str) -> str:
    tags = sorted(target.version(name).annotations.tags.items())
    return json.dumps([target.read(name).dtypes, tags, target.policies.to_json()])


def _register(target: Target, name: str) -> RecordLog:
    return RecordLog(target.files, f"{target.folder}/{name}/_editions")
