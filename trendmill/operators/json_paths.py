"""Path discovery for arbitrarily nested JSON documents.

Spark SQL cannot traverse a document of unknown depth, so this step runs in Python. Each document
is parsed only there, and each batch is pre-aggregated to one row per group, path and type.
"""

from __future__ import annotations

import json
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from trendmill.functions.aggregates import aliased_exprs

# Objects are parsed as tuples of pairs to detect duplicate keys. All numbers are parsed as floats.
JSON_TYPES = {
    tuple: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def count_paths(document: str) -> Counter[tuple[str, str]]:
    """Count the values below the root by path and JSON type, using ``[]`` for array elements.

    The result is empty unless the document is a single well-formed object with no duplicate keys.
    """
    try:
        root = json.loads(
            document, object_pairs_hook=tuple, parse_int=float, parse_constant=int
        )
    except (ValueError, RecursionError):
        return Counter()
    counts: Counter[tuple[str, str]] = Counter()
    stack = [("$", [root])] if type(root) is tuple else []
    while stack:
        path, values = stack.pop()
        children = defaultdict(list)
        for value in values:
            if type(value) is tuple:
                if len(dict(value)) < len(value):
                    return Counter()
                for key, child in value:
                    children[key].append(child)
            elif type(value) is list:
                children[None].extend(value)
        for key, child_values in children.items():
            child_path = f"{path}[]" if key is None else f"{path}.{key}"
            type_counts = Counter(map(type, child_values))
            for value_type, count in type_counts.items():
                counts[child_path, JSON_TYPES[value_type]] += count
            if tuple in type_counts or list in type_counts:
                stack.append((child_path, child_values))
    return counts


def path_profile(
    df: DataFrame, group_col: str, time_col: str, json_col: str = "raw_json"
) -> DataFrame:
    """Profile valid JSON documents, returning one row per ``group_col``, ``path`` and ``json_type``.

    ``occurrences`` counts the values and ``payloads`` counts the documents containing them.
    ``first_seen`` and ``last_seen`` are the minimum and maximum ``time_col`` of those documents.
    """
    keys = [group_col, "path", "json_type"]
    aggs = {
        "occurrences": "sum",
        "payloads": "sum",
        "first_seen": "min",
        "last_seen": "max",
    }

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path_records = [
                (row_index, path.encode(errors="replace").decode(), json_type, count, 1)
                for row_index, document in enumerate(batch[json_col])
                for (path, json_type), count in count_paths(
                    document.as_py() or ""
                ).items()
            ]
            if path_records:
                row_indices, *path_arrays = map(
                    pa.array, zip(*path_records, strict=True)
                )
                times = batch[time_col].take(row_indices)
                table = pa.table(
                    [batch[group_col].take(row_indices), *path_arrays, times, times],
                    [*keys, *aggs],
                )
                aggregated = table.group_by(keys, use_threads=False).aggregate(
                    list(aggs.items())
                )
                yield from aggregated.rename_columns([*keys, *aggs]).to_batches()

    dtypes = dict(df.dtypes)
    partial_df = df.select(group_col, time_col, json_col).mapInArrow(
        profile_batches,
        f"{group_col} {dtypes[group_col]}, path string, json_type string, occurrences bigint,"
        f" payloads bigint, first_seen {dtypes[time_col]}, last_seen {dtypes[time_col]}",
    )
    return partial_df.groupBy(keys).agg(
        *aliased_exprs(**{name: f"{aggs[name]}({name})" for name in aggs})
    )


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
