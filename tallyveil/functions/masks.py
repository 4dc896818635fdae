"""Masking expressions.

Each mask is a Spark SQL template with a ``{value}`` placeholder, so the same mask can be used in
both a DataFrame projection and a catalog view definition.
"""

REDACTED = "***"

# The hash is deterministic, so joins still work. It is unsalted: values from a small domain can
# be brute-forced, which makes this pseudonymisation rather than anonymisation.
HASH = "CASE WHEN {value} = '' THEN '' ELSE sha2({value}, 256) END"

# Nulls are redacted too, so a reader cannot distinguish a missing value from a masked one.
REDACT = "CASE WHEN {value} = '' THEN '' ELSE '***' END"

# Strings of four characters or fewer would be fully exposed, so they are redacted instead.
LAST_FOUR = (
    "CASE WHEN {value} = '' THEN '' "
    "WHEN length({value}) > 4 THEN concat('***', right({value}, 4)) ELSE '***' END"
)

TRUNCATE_TO_MONTH = "trunc({value}, 'month')"

FLOOR_TO_HUNDREDS = "floor({value}, -2)"
