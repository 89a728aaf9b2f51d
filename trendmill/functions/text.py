"""Cleaning helpers for user-entered lists, tags, error messages and binary data."""

import re

from trendmill.functions.documents import (
    is_single_value,
    get_json_field,
    parse_with_end_marker,
)

MAX_ERROR_LENGTH = 1000
ASCII_WHITE_SPACE = " \t\n\r\v\f"
API_KEY_PATTERN = r"([?&]key=)[A-Za-z0-9_-]+"
URL_PATTERN = r'https?://[^\s"]+'
STACK_FRAME_PATTERN = r"\n[ \t][^\n]*"


def trim_whitespace(text: str) -> str:
    """Strip surrounding ASCII whitespace; plain ``trim`` would leave tabs and newlines."""
    return f"btrim({text}, '{ASCII_WHITE_SPACE}')"


def split_list(text: str, upper_case: bool = False) -> str:
    """Split a comma-separated list into trimmed, non-empty, distinct entries, preserving order."""
    entry = (
        f"upper({trim_whitespace('entry')})" if upper_case else trim_whitespace("entry")
    )
    return _distinct_entries(f"transform(split({text}, ','), entry -> {entry})")


def tag_list(json_text: str) -> str:
    """Extract the strings of a JSON array as trimmed, lowercase, non-empty, distinct tags.

    Returns NULL if the input is not a JSON array.
    """
    return _clean_tags(_parse_array_elements(json_text))


def variant_tag_list(variant: str) -> str:
    """Apply `tag_list` to a variant, avoiding a JSON round trip if it is already an array."""
    parsed_from_text = _parse_array_elements(f"CAST({variant} AS STRING)")
    return _clean_tags(
        f"coalesce(try_cast({variant} AS array<variant>), {parsed_from_text})"
    )


def _parse_array_elements(json_text: str) -> str:
    elements = f"IF({is_single_value('framed')}, {get_json_field('framed', '', 'array<variant>')}, NULL)"
    # Bind the parsed value to a lambda variable because it is referenced twice.
    return (
        f"transform(array({parse_with_end_marker(json_text)}), framed -> {elements})[0]"
    )


def _clean_tags(elements: str) -> str:
    strings = f"filter({elements}, element -> schema_of_variant(element) = 'STRING')"
    tag = f"lower({trim_whitespace('CAST(element AS STRING)')})"
    return _distinct_entries(f"transform({strings}, element -> {tag})")


def _distinct_entries(entries: str) -> str:
    return f"array_distinct(array_remove({entries}, ''))"


def storable_error(text: str) -> str:
    """Redact API keys in an error message's URLs and truncate it to `MAX_ERROR_LENGTH`."""
    return f"left({_redact_api_key(text)}, {MAX_ERROR_LENGTH})"


def error_cause(text: str) -> str:
    """Normalize an error message by removing request-specific URLs and stack frames."""
    message = f"regexp_replace({_redact_api_key(text)}, r'{STACK_FRAME_PATTERN}', '')"
    return f"regexp_replace({message}, r'{URL_PATTERN}', '<url>')"


def _redact_api_key(text: str) -> str:
    return f"regexp_replace({text}, r'{API_KEY_PATTERN}', '$1***')"


def format_error(error: Exception) -> str:
    """Format an exception with the same redaction and truncation as `storable_error`."""
    text = f"{type(error).__name__}: {error}"
    return re.sub(API_KEY_PATTERN, r"\1***", text)[:MAX_ERROR_LENGTH]


def decode_utf8(binary: str) -> str:
    """Decode bytes as UTF-8, dropping invalid byte sequences.

    ``make_valid_utf8`` replaces invalid bytes with U+FFFD. To preserve U+FFFD characters already in
    the input, they are escaped as ``~1`` (and ``~`` as ``~0``) while the replacements are removed.
    """
    escaped = f"replace(replace(CAST({binary} AS STRING), '~', '~0'), '\ufffd', '~1')"
    valid = f"replace(make_valid_utf8({escaped}), '\ufffd', '')"
    return f"replace(replace({valid}, '~1', '\ufffd'), '~0', '~')"


def quoted_name(name: str) -> str:
    """Quote a column name with backticks for use in SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
