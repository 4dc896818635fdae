"""String expressions, and quoting helpers for the few statements that require raw SQL."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate

_TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def ascii_upper(column: Column | str) -> Column:
    """Uppercase ASCII letters only, so Unicode case mapping cannot produce a privileged name."""
    return translate(column, string.ascii_lowercase, string.ascii_uppercase)


def ascii_upper_text(text: str) -> str:
    """Uppercase the ASCII letters of a Python string, matching ``ascii_upper``."""
    return text.translate(_TO_UPPER)


def identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote text as a Spark SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )
