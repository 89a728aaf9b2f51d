"""Spark catalog registration: one database per layer and one commented entry per table.

Append-only tables are registered as external tables over their folders. All others are views over
external tables in the ``state`` database. Catalog entries are never dropped.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

from trendmill.functions.text import quoted_name, string_literal
from trendmill.storage.commits import COMMIT_COLUMN, FILE_COMMIT_EXPR
from trendmill.storage.folder import Folder
from trendmill.storage.specs import LAYERS, TableSpec


def database_name(root: Folder, layer: str) -> str:
    """Build a database name from the root folder's name, a path checksum and the layer.

    The checksum distinguishes warehouses whose root folders have the same name.
    """
    prefix = _sanitize_name(root.path.rpartition("/")[2])
    return f"{prefix}_{zlib.crc32(root.path.encode()):08x}_{layer}"


def create_database(root: Folder, layer: str) -> None:
    root.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database_name(root, layer)}"
        f" COMMENT {string_literal(LAYERS[layer])} LOCATION {string_literal((root / layer).path)}"
    )


@dataclass(frozen=True)
class CatalogEntry:
    """Catalog entry for a table under ``root``, with optional initial data at ``base``."""

    root: Folder
    spec: TableSpec
    base: str | None

    @property
    def name(self) -> str:
        return self._name_in(self.spec.layer)

    def exists(self) -> bool:
        catalog = self.root.spark.catalog
        database = database_name(self.root, self.spec.layer)
        return catalog.databaseExists(database) and catalog.tableExists(self.name)

    def create(self, current_rows_sql: str | None) -> None:
        """Register the table or view.

        ``current_rows_sql`` selects from ``stored``, a CTE over all of the table's files.
        """
        spec = self.spec
        folder = self.root / self.spec.layer / self.spec.name
        folder.make()
        if not (current_rows_sql or self.base):
            self._create_table(self.name, folder.path)
            return
        column_names = ", ".join(map(quoted_name, spec.names()))
        partition_exprs = "".join(
            f", regexp_extract(_metadata.file_path, '.*/{name}=([^/]*)') AS {name}"
            for name in spec.layout
        )
        selects = []
        for path, suffix, commit_expr in (
            (folder.path, "files", FILE_COMMIT_EXPR),
            (self.base, "base", 0),
        ):
            if path:
                self._create_table(table := f"{self._name_in('state')}_{suffix}", path)
                selects.append(
                    f"SELECT {column_names}{partition_exprs}, {commit_expr} AS {COMMIT_COLUMN} FROM {table}"
                )
        view_columns = ", ".join(column.ddl(typed=False) for column in spec.visible())
        self.root.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} ({view_columns}) COMMENT {string_literal(spec.comment)}"
            f" AS WITH stored AS ({' UNION ALL '.join(selects)})"
            f" SELECT {column_names} FROM ({current_rows_sql or 'TABLE stored'})"
        )

    def refresh(self) -> None:
        """Invalidate the session's cached file listing so that new files become visible."""
        catalog = self.root.spark.catalog
        files_table = f"{self._name_in('state')}_files"
        catalog.refreshTable(
            files_table if catalog.tableExists(files_table) else self.name
        )

    def _create_table(self, name: str, path: str) -> None:
        self.root.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.spec.ddl()}) USING parquet"
            f" OPTIONS (recursiveFileLookup true) COMMENT {string_literal(self.spec.comment)}"
            f" LOCATION {string_literal(path)}"
        )

    def _name_in(self, layer: str) -> str:
        return f"{database_name(self.root, layer)}.{_sanitize_name(self.spec.name)}"


def _sanitize_name(name: str) -> str:
    return re.sub("[^a-z0-9_]", "__", name.lower())
