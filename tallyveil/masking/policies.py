"""Masking tags, role clearance levels, and the mask for each tag value and data type."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from tallyveil.errors import MaskingError
from tallyveil.functions import masks
from tallyveil.functions.text import ascii_upper_text, identifier
from tallyveil.storage.annotations import Tag, get_tag

# Tag names and their allowed values.
LEVEL_1 = "masking_policy_secure_level_1"
LEVEL_2 = "masking_policy_secure_level_2"
MASK_HASH = "mask_hash"
MASK_ANONYMOUS = "mask_anonymous"
MASK_LAST_FOUR = "mask_last_four"

# The roles that grant clearance, lowest first, and the two built-in roles that inherit them all.
CLEARANCE_ROLES = {"SECURE_LEVEL_0": 0, "SECURE_LEVEL_1": 1, "SECURE_LEVEL_2": 2}
BUILT_IN_ROLES = {**CLEARANCE_ROLES, "DEVELOPER": 2, "SYSADMIN": 2}
BUILD_ROLE = "DEVELOPER"
UNCLEARED_ROLE = "SECURE_LEVEL_0"
LOWER_ROLES = ("SECURE_LEVEL_0", "SECURE_LEVEL_1")
NO_CLEARANCE = -1


def get_clearance(role: str) -> int:
    """Return a built-in role's clearance, ignoring ASCII case, or ``NO_CLEARANCE`` for other roles."""
    if not role:
        raise MaskingError("a masked read needs an explicit reader role")
    return BUILT_IN_ROLES.get(ascii_upper_text(role), NO_CLEARANCE)


class MaskingRule(NamedTuple):
    """A SQL expression, ``mask``, that replaces a column for readers below clearance ``level``."""

    level: int
    mask: str


@dataclass(frozen=True)
class MaskingPolicies:
    """The clearance each tag name requires, and a mask for each tag value and type name."""

    levels: Mapping[str, int]
    methods: Mapping[str, Mapping[str, str]]

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> MaskingPolicies:
        return cls(**json.loads(text))

    def with_method(
        self, tag_value: str, data_type: type[DataType], mask: str
    ) -> MaskingPolicies:
        """Return a copy with a mask added for a new combination of tag value and data type."""
        masks_by_type = self.methods.get(tag_value, {})
        type_name = data_type.typeName()
        if type_name in masks_by_type:
            raise MaskingError(
                f"{tag_value} is already defined for {type_name} columns"
            )
        return replace(
            self,
            methods={**self.methods, tag_value: {**masks_by_type, type_name: mask}},
        )

    def merged_with(self, other: MaskingPolicies) -> MaskingPolicies:
        """Merge two sets of policies, with ``other`` taking precedence on conflicts."""
        methods = {
            tag_value: {
                **self.methods.get(tag_value, {}),
                **other.methods.get(tag_value, {}),
            }
            for tag_value in (*self.methods, *other.methods)
        }
        return MaskingPolicies({**self.levels, **other.levels}, methods)

    def stricter(self, old: Tag, new: Tag) -> Tag:
        """Combine two tags at the higher level, keeping the old value if the new one is a hash."""
        tag_name = max(new.name, old.name, key=self.levels.get)
        return Tag(tag_name, old.value if new.value == MASK_HASH else new.value)

    def rule_for(self, column: StructField) -> MaskingRule | None:
        """Return a column's masking rule, or None if untagged. Raise if the tag is unsupported."""
        tag = get_tag(column)
        if tag is None:
            return None
        if tag.name not in self.levels:
            raise MaskingError(f"column {column.name}: unknown tag {tag.name!r}")
        if tag.value not in self.methods:
            raise MaskingError(
                f"column {column.name}: tag value {tag.value!r} is not allowed"
            )
        type_name = column.dataType.simpleString()
        mask = self.methods[tag.value].get(column.dataType.typeName())
        if mask is None:
            raise MaskingError(
                f"column {column.name}: {tag.value} has no policy for {type_name}"
            )
        expression = mask.replace("{value}", identifier(column.name))
        return MaskingRule(self.levels[tag.name], f"CAST({expression} AS {type_name})")

    def validate(self, schema: StructType) -> None:
        """Raise ``MaskingError`` if any tag in ``schema`` has no matching policy."""
        for column in schema:
            self.rule_for(column)


STANDARD_POLICIES = MaskingPolicies(
    levels={LEVEL_1: 1, LEVEL_2: 2},
    methods={
        MASK_HASH: {"string": masks.HASH},
        MASK_ANONYMOUS: {"string": masks.REDACT},
    },
)

PHONE_POLICIES = STANDARD_POLICIES.with_method(
    MASK_LAST_FOUR, StringType, masks.LAST_FOUR
)

DATE_AND_AMOUNT_POLICIES = STANDARD_POLICIES.with_method(
    MASK_ANONYMOUS, DateType, masks.TRUNCATE_TO_MONTH
).with_method(MASK_ANONYMOUS, DecimalType, masks.FLOOR_TO_HUNDREDS)
