"""Strict JSON parsing into variants, and field extraction from the parsed documents.

``try_parse_json`` stops after the first value, so it accepts ``{} trailing text``. To detect this,
the input is wrapped in an array followed by an end marker. The marker is the second element only
if the input was exactly one value. The document stays wrapped because extracting it would copy
it; `get_json_field` accounts for the wrapper.
"""

END_MARKER = "end-of-document:7f3c9b1e"


def parse_with_end_marker(text: str) -> str:
    """Parse JSON into the variant ``[document, marker]``; NULL if malformed or keys repeat."""
    return f"""try_parse_json(concat('[', {text}, ',"{END_MARKER}"]'))"""


def is_single_value(document: str) -> str:
    """Check that the input to `parse_with_end_marker` was exactly one JSON value."""
    return f"try_variant_get({document}, '$[1]', 'string') = '{END_MARKER}'"


def is_object(document: str, path: str = "") -> str:
    """Check whether the value at ``path`` is a JSON object."""
    return f"{get_json_field(document, path, 'struct<>')} IS NOT NULL"


def get_json_field(document: str, path: str, data_type: str) -> str:
    """Extract the value at a dotted, case-sensitive path; NULL if missing or not castable.

    Objects and arrays read as ``string`` are returned as compact JSON with sorted keys.
    """
    path_suffix = f".{path}" if path else ""
    return f"try_variant_get({document}, '$[0]{path_suffix}', '{data_type}')"


def item_count(document: str) -> str:
    """Return the length of ``items``, or 0 if it is not an array."""
    return f"coalesce(array_size({get_json_field(document, 'items', 'array<struct<>>')}), 0)"
