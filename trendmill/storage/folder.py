"""Folder operations on any file system that Spark is configured to use."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A path accessed through the Hadoop FileSystem API with the Spark session's credentials."""

    def __init__(
        self, spark: SparkSession, path: str, hadoop: _HadoopContext | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop = hadoop or _HadoopContext(spark, self.path)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self._hadoop)

    def absolute(self) -> Folder:
        """Return this folder with a fully qualified path, independent of the working directory."""
        path = self._files.makeQualified(self._location).toString()
        return Folder(self.spark, path, self._hadoop)

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def make(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def partitions(self, column: str) -> dict[str, Folder]:
        """Map partition values to their ``column=VALUE`` subfolders, in lexicographic order."""
        prefix = f"{column}="
        names = (name for name in self.names() if name.startswith(prefix))
        return {name.removeprefix(prefix): self / name for name in names}

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a uniquely named temporary subfolder and delete whatever remains of it on exit."""
        temp_dir = self / uuid.uuid4().hex
        try:
            yield temp_dir
        finally:
            temp_dir._files.delete(temp_dir._location, True)

    def read_json(self, name: str) -> dict:
        stream = self._files.open((self / name)._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, value: Mapping) -> None:
        self.write_bytes(name, json.dumps(value, indent=1).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file. Use only on folders that have not been published yet."""
        stream = self._files.create((self / name)._location, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: Folder) -> None:
        """Atomically rename this folder or file.

        Raises ``FileExistsError`` if ``target`` is a non-empty folder.
        """
        try:
            self._hadoop.rename(self._location, target._location)
        except (OSError, Py4JJavaError) as error:
            if target.exists():
                raise FileExistsError(target.path) from error
            raise

    @cached_property
    def _location(self):
        return self._hadoop.path_type(self.path)

    @property
    def _files(self):
        return self._hadoop.files


class _HadoopContext:
    """Hadoop JVM objects shared by a folder and its descendants."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path_type = self._type("Path")
        self.files = self.path_type(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._address = self.files.getUri()

    def rename(self, source, target) -> None:
        # ``FileSystem.rename`` would move the source inside the target if it is an existing folder.
        # On local and mounted disks, ``FileContext`` does the same if it loses a race.
        if self._address.getScheme() == "file":
            os.rename(
                *(self.files.pathToFile(path).getPath() for path in (source, target))
            )
            return
        file_context = self._type("FileContext").getFileContext(
            self._address, self.files.getConf()
        )
        no_options = self._spark.sparkContext._gateway.new_array(
            self._type("Options$Rename"), 0
        )
        file_context.rename(source, target, no_options)

    def _type(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")
