"""Versioned job outputs that make reruns safe.

Each run writes an output to `<folder>/<name>/v<number>`, and readers use the latest complete version.
A failed rerun therefore leaves the last successful output in place, and no job ever deletes data.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from statloom.sources.delimited import read_csv, write_csv
from statloom.sources.folders import Folder

Tables = dict[str, DataFrame]
"""A job's return value: maps each output name to a DataFrame that reads the saved output."""


class Outputs:
    """Reads and writes named, versioned outputs in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def _versions(self, name: str) -> list[str]:
        return [
            entry
            for entry in self._folder.names(name)
            if re.fullmatch(r"v\d{6}", entry)
        ]

    def _next_path(self, name: str) -> str:
        latest_version = max(
            (int(version[1:]) for version in self._versions(name)), default=0
        )
        return f"{self._folder.path}/{name}/v{latest_version + 1:06d}"

    def path(self, name: str) -> str:
        """Return the path of an output's latest complete version."""
        for version in reversed(self._versions(name)):
            if self._folder.exists(f"{name}/{version}/_SUCCESS"):
                return f"{self._folder.path}/{name}/{version}"
        raise FileNotFoundError(
            f"{self._folder.path} holds no complete output called {name}."
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet as a new version of an output, and return a DataFrame that reads it back."""
        path = self._next_path(name)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def publish_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Like `publish`, but write CSV with a header row."""
        path = self._next_path(name)
        write_csv(df, path)
        return read_csv(self._spark, path, df.schema)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> Tables:
        """Publish each table under its name."""
        return {name: self.publish(name, df) for name, df in tables.items()}

    def read(self, name: str) -> DataFrame:
        """Read the latest complete version of a Parquet output."""
        return self._spark.read.parquet(self.path(name))
