"""Repair payloads that were stored as Python ``repr`` strings instead of JSON."""

from __future__ import annotations

import ast
import json
import sys
import warnings
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Flush the buffer of repaired strings once it reaches this many characters.
MAX_BUFFERED_CHARS = 2**18


def literal_to_json(text: str) -> str | None:
    """Convert a Python dict literal to compact JSON with sorted keys; None for any other input.

    The input is only parsed into an AST and is never executed.
    """
    try:
        with warnings.catch_warnings(action="ignore"):
            root = ast.parse(text.lstrip(" \t"), mode="eval").body
        if not isinstance(root, ast.Dict):
            return None
        json_text = json.dumps(
            _ast_to_json_value(root),
            ensure_ascii=False,
            allow_nan=False,
            sort_keys=True,
            separators=(",", ":"),
        )
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        return None
    # Combine escaped surrogate pairs into single characters and keep lone surrogates escaped.
    normalized = json_text.encode("utf-16", "surrogatepass").decode(
        "utf-16", "surrogatepass"
    )
    return normalized.encode("utf-8", "backslashreplace").decode()


def _ast_to_json_value(node: ast.expr | None) -> object:
    match node:
        case ast.Constant(value=str() | int() | float() | None):
            return node.value
        case ast.UnaryOp(
            op=ast.USub() | ast.UAdd(), operand=ast.Constant(value=int() | float())
        ):
            return ast.literal_eval(node)
        case ast.List():
            return [_ast_to_json_value(element) for element in node.elts]
        case ast.Dict():
            keys = [_ast_to_json_value(key) for key in node.keys]
            if all(isinstance(key, str) for key in keys) and len(set(keys)) == len(
                keys
            ):
                return dict(
                    zip(keys, map(_ast_to_json_value, node.values), strict=True)
                )
    raise ValueError("The literal has no JSON equivalent")


def repair_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Apply `literal_to_json` to each value, yielding the results in order in small chunks.

    A single emoji makes a Python string use four bytes per character, so a batch is never decoded
    all at once.
    """
    for batch in batches:
        buffer, buffered_chars = [], 0
        for text in batch:
            buffer.append(literal_to_json(text.as_py()) if text.is_valid else None)
            buffered_chars += len(buffer[-1] or "")
            if buffered_chars >= MAX_BUFFERED_CHARS:
                yield pa.array(buffer, batch.type)
                buffer, buffered_chars = [], 0
        if buffer:
            yield pa.array(buffer, batch.type)


def repaired_json(text: Column) -> Column:
    """Apply `literal_to_json` to a column using an Arrow UDF. NULLs are preserved."""
    return F.arrow_udf(repair_batches, "string")(text)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
