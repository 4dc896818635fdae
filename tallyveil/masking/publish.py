"""Publish masked copies and views of a tagged relation for each role.

Spark has no built-in access control: anyone who can read a table's files sees plaintext. Each role
therefore gets its own area, a database and folder that only that role should be granted access to.
Published data is masked again whenever the relation's tags change.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyveil.errors import MaskingError
from tallyveil.functions.text import ascii_upper_text
from tallyveil.governance.roles import all_role_clearances, lookup_clearances
from tallyveil.masking.editions import MaskedVariant, publish_variants
from tallyveil.masking.policies import CLEARANCE_ROLES
from tallyveil.storage.annotations import Annotations, Tag
from tallyveil.storage.target import DraftTable, Target

_READER_ANNOTATIONS = Annotations(
    "The clearance at which each role receives a published relation.",
    {
        "role_name": "The role, in ASCII upper case.",
        "clearance": "Its level, or -1 for none.",
    },
)


def role_area(target: Target, role: str) -> Target:
    """Return the target area containing only the data that ``role`` is authorised to read."""
    return target.area(_role_area_name(role))


def write_with_view(
    target: Target, name: str, df: DataFrame, annotations: Annotations
) -> None:
    """Overwrite a plaintext table and its view ``<name>_view``, applying the same tags to both."""
    target.write_table(name, df, annotations)
    table_annotations = target.version(name).annotations
    view_annotations = Annotations(
        table_annotations.description, tags=table_annotations.tags, all_tags=True
    )
    target.publish_view(
        f"{name}_view", f"SELECT * FROM {target.qualified(name)}", view_annotations
    )


def set_tags(target: Target, name: str, changes: Mapping[str, Tag | None]) -> None:
    """Update a relation's column tags without rewriting its data files. None removes a tag.

    If any change is invalid, no changes are applied.
    """
    current_version = target.version(name)
    df = target.read(name)
    if unknown_columns := sorted(set(changes) - set(df.columns)):
        raise MaskingError(f"{name} has no columns {unknown_columns}")
    tags = {
        column: tag
        for column, tag in {**current_version.annotations.tags, **changes}.items()
        if tag
    }
    schema = Annotations(tags=tags, all_tags=True).apply(df).schema
    target.policies.validate(schema)
    new_version = replace(
        current_version,
        number=current_version.number + 1,
        annotations=replace(current_version.annotations, tags=tags),
        schema=current_version.schema and schema.toNullable().jsonValue(),
    )
    target.publish(DraftTable(name, new_version))


def publish_copies(
    target: Target, name: str, roles: Iterable[str], grants: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Write a copy per role, masked by the relation's stored tags, and return the copies by role.

    With ``grants``, each role gets its inherited clearance. Otherwise only built-in roles have one.
    """
    return _publish(target, name, roles, grants, is_copy=True)


def publish_views(
    target: Target, name: str, roles: Iterable[str], grants: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Publish a masking view per role. Views store no data, but rely on catalog access control."""
    return _publish(target, name, roles, grants, is_copy=False)


def publish_to_granted_roles(target: Target, name: str, grants: DataFrame) -> DataFrame:
    """Publish a relation to every role in ``grants``, and return (role_name, clearance).

    Roles with the same clearance share a copy, so there are always three copies. Republishing
    overwrites the access list, revoking any access that a role no longer has.
    """
    role_clearances = target.area("access").store(
        f"{name}_readers", all_role_clearances(grants), _READER_ANNOTATIONS
    )
    publish_copies(target, name, CLEARANCE_ROLES)
    return role_clearances


def read_published(target: Target, name: str, role: str) -> DataFrame:
    """Read a role's copy from ``publish_to_granted_roles``. Raise if the role has no clearance."""
    role_clearances = target.area("access").read(f"{name}_readers")
    role_row = role_clearances.filter(
        col("role_name") == ascii_upper_text(role)
    ).first()
    for clearance_role, level in CLEARANCE_ROLES.items():
        if role_row and role_row.clearance == level:
            return role_area(target, clearance_role).read(name)
    raise MaskingError(
        f"role {role!r} holds no clearance level, so {name} is closed to it"
    )


def _publish(
    target: Target,
    name: str,
    roles: Iterable[str],
    grants: DataFrame | None,
    is_copy: bool,
) -> dict[str, DataFrame]:
    clearances = lookup_clearances(roles, grants)
    areas = {role: role_area(target, role) for role in clearances}
    publish_variants(
        target,
        name,
        {
            _role_area_name(role): MaskedVariant(level, is_copy)
            for role, level in clearances.items()
        },
    )
    return {role: area.read(name) for role, area in areas.items()}


def _role_area_name(role: str) -> str:
    return f"for_{role.lower()}"
