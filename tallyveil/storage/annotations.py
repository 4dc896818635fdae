"""Descriptions and masking tags stored in DataFrame column metadata."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from tallyveil.errors import MaskingError
from tallyveil.functions.text import identifier

COMMENT = "comment"
TAG_NAME = "masking_tag_name"
TAG_VALUE = "masking_tag_value"


class Tag(NamedTuple):
    """A masking tag. The name controls plaintext access; the value selects the mask to apply."""

    name: str
    value: str


def get_tag(column: StructField) -> Tag | None:
    """Return a column's masking tag, or ``None`` if it is untagged."""
    if TAG_NAME not in column.metadata:
        return None
    return Tag(column.metadata[TAG_NAME], column.metadata.get(TAG_VALUE))


def metadata_without_tag(column: StructField) -> dict:
    """Return a column's metadata without its masking tag."""
    return {
        key: value
        for key, value in column.metadata.items()
        if key not in (TAG_NAME, TAG_VALUE)
    }


@dataclass(frozen=True)
class Annotations:
    """A relation's metadata: its description, column descriptions and masking tags.

    By default, tags are merged with those on the DataFrame or the relation it replaces, so none is
    accidentally dropped or weakened. With ``all_tags``, the given tags replace all existing ones.
    """

    description: str = ""
    columns: Mapping[str, str] = field(default_factory=dict)
    tags: Mapping[str, Tag] = field(default_factory=dict)
    all_tags: bool = False

    @classmethod
    def of(cls, schema: StructType, description: str = "") -> Annotations:
        """Extract annotations from the column metadata of ``schema``."""
        return cls(
            description,
            {
                column.name: column.metadata[COMMENT]
                for column in schema
                if COMMENT in column.metadata
            },
            {column.name: tag for column in schema if (tag := get_tag(column))},
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Attach the descriptions and tags to ``df`` without changing its values.

        Tagging a missing column is an error, since a misspelt name would leave data unprotected.
        """
        missing_columns = sorted(set(self.tags) - set(df.columns))
        if missing_columns:
            raise MaskingError(
                f"tags are declared for columns that do not exist: {missing_columns}"
            )
        return df.select([self._annotated(column) for column in df.schema])

    def _annotated(self, column: StructField) -> Column:
        metadata = (
            metadata_without_tag(column) if self.all_tags else dict(column.metadata)
        )
        if column.name in self.columns:
            metadata[COMMENT] = self.columns[column.name]
        if column.name in self.tags:
            metadata[TAG_NAME], metadata[TAG_VALUE] = self.tags[column.name]
        return col(identifier(column.name)).alias(column.name, metadata=metadata)
