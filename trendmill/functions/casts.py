"""Strict casts for payload values. Values that cannot be converted exactly become NULL.

Spark's built-in casts are too lenient for the feeds: they trim whitespace, parse ``yes`` as true,
truncate fractional numbers and ignore time zone offsets.
"""

INTEGER_PATTERN = r"^-?[0-9]+\z"
# Group 1 captures the local date and time.
TIME_PATTERN = (
    r"^(?!0000)(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?)"
    r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)


def integer(text: str) -> str:
    """Parse digits with an optional minus sign as BIGINT, e.g. ``'03'`` becomes 3."""
    return f"try_cast(regexp_extract({text}, r'{INTEGER_PATTERN}', 0) AS BIGINT)"


def json_integer(variant: str) -> str:
    """Parse a quoted or unquoted JSON integer. Rejects ``50.0`` even though it prints as ``50``."""
    text = f"CAST({variant} AS STRING)"
    return f"CASE WHEN schema_of_variant({variant}) IN ('STRING', 'BIGINT') THEN {integer(text)} END"


def non_integer_text(variant: str) -> str:
    """Format a value rejected by `json_integer` to show why, e.g. ``50.0`` keeps its ``.0``."""
    text = f"CAST({variant} AS STRING)"
    return f"concat({text}, IF({integer(text)} IS NULL, '', '.0'))"


def boolean(text: str) -> str:
    """Parse a boolean, accepting only ``true`` or ``false``."""
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def utc_time(text: str) -> str:
    """Parse a valid ISO 8601 timestamp, converting it to UTC if it has an offset."""
    local_time = (
        f"try_cast(regexp_extract({text}, r'{TIME_PATTERN}', 1) AS TIMESTAMP_NTZ)"
    )
    offset = f"try_cast(substr({text}, -6) AS INTERVAL HOUR TO MINUTE)"
    return f"({local_time} - IF(substr({text}, -6, 1) IN ('+', '-'), {offset}, INTERVAL 0 MINUTES))"
