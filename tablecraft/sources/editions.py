"""Versioned job outputs, published so that a rerun replaces all of them atomically.

Each run writes to a new numbered directory and writes a completion marker last. The current version is
the highest completed one, so readers never see partial output and a failed run changes nothing.
Old versions are left to the storage retention policy. Each output supports one writer at a time.

CSV exports are for external consumers that are unaware of versioning. The newest exports live in a
``latest`` directory next to the versions, and are moved back to their own version when superseded.
"""

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from posixpath import dirname
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablecraft.session import run_concurrently
from tablecraft.sources import files
from tablecraft.sources.csv_files import read_csv, write_csv
from tablecraft.sources.tables import create_literal_table
from tablecraft.sources.workspace import make_unique_path, write_table

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_COMPLETE"
LATEST = "latest"
_EXPORTS, _OWNER_MARK = "exports", "_EDITION"
_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_FOLDER_NAME_PATTERN = re.compile(
    rf"(?P<number>[0-9]{{8}})-(?P<label>{_LABEL_PATTERN})"
)


@dataclass(frozen=True)
class Edition:
    """The tables, files and reports written by a single run."""

    spark: SparkSession
    folder: str
    label: str

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        return write_table(df, self.path(name), partition_by)

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently with ``write_table``."""
        write_tasks = [
            partial(self.write_table, name, df) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))

    def read_table(self, name: str) -> DataFrame:
        """Read a Parquet table from this version."""
        return self.spark.read.parquet(self.path(name))

    def write_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a CSV export with a header. It is moved to ``LATEST`` when the version is published."""
        write_csv(df, self.path(f"{_EXPORTS}/{name}"), partition_by)

    def csv_path(self, name: str) -> str:
        """Return the current path of a CSV export written by this version."""
        exports_dir = files.find_first_existing(
            self.spark, [self.path(_EXPORTS), f"{dirname(self.folder)}/{LATEST}"]
        )
        return f"{exports_dir}/{name}"

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        """Read a CSV export from its current path."""
        return read_csv(self.spark, self.csv_path(name), schema, line_separator="\n")

    def write_report(self, name: str, metrics: Any) -> None:
        """Log a small set of metrics and write them to ``<name>.json``."""
        log.info("%s: %s", name, metrics)
        files.write_json(self.spark, self.path(f"{name}.json"), metrics)

    def read_report(self, name: str) -> Any:
        """Read the metrics written by ``write_report``."""
        return files.read_json(self.spark, self.path(f"{name}.json"))


class Editions:
    """Manages the versions of the output at ``<output_dir>/<name>``.

    Without an ``output_dir``, versions go to a new directory on the cluster's shared storage. With
    ``sole_writer`` (e.g. a running stream), the directory is listed once and new versions are tracked in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        sole_writer: bool = False,
    ):
        self.spark = spark
        self.folder = resolve_output_dir(spark, output_dir, name)
        self._tracked = self._listed() if sole_writer else None

    def complete(self, label: str | None = None) -> Iterator[Edition]:
        """Yield completed versions, newest first, optionally filtered by ``label``."""
        for match in reversed(self._attempts()):
            version = Edition(
                self.spark, f"{self.folder}/{match.string}", match["label"]
            )
            if label in (None, version.label) and files.exists(
                self.spark, version.path(COMPLETION_MARKER)
            ):
                yield version

    def current(self) -> Edition | None:
        """Return the latest completed version, or ``None`` if there is none."""
        return next(self.complete(), None)

    def read_table(self, name: str, schema: str) -> DataFrame:
        """Read a Parquet table from the current version, or return an empty DataFrame if none is published."""
        version = self.current()
        if version is None:
            return create_literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(version.path(name))

    def has(self, label: str) -> bool:
        """Return whether a completed version with this label exists."""
        return next(self.complete(label), None) is not None

    @contextmanager
    def publish(self, label: str = "run") -> Iterator[Edition]:
        """Yield a new version and commit it if the ``with`` block exits without an error."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label takes only letters, digits, '_', '.' and '-': {label!r}"
            )
        version_number = 1 + max(
            (int(match["number"]) for match in self._attempts()), default=0
        )
        dir_name = f"{version_number:08d}-{label}"
        if self._tracked is not None:
            self._tracked.append(_FOLDER_NAME_PATTERN.fullmatch(dir_name))
        version = Edition(self.spark, f"{self.folder}/{dir_name}", label)
        yield version
        files.write_json(
            self.spark,
            version.path(COMPLETION_MARKER),
            {"edition": version_number, "label": label},
        )
        if files.exists(self.spark, version.path(_EXPORTS)):
            self._hand_over(dir_name)
        log.info("published %s", version.folder)

    def _hand_over(self, dir_name: str) -> None:
        """Promote a version's CSV exports to ``LATEST``, deleting nothing. Fails if it exists without an owner marker."""
        latest_dir = f"{self.folder}/{LATEST}"
        exports_dir = f"{self.folder}/{dir_name}/{_EXPORTS}"
        files.write_json(self.spark, f"{exports_dir}/{_OWNER_MARK}", dir_name)
        if files.exists(self.spark, f"{latest_dir}/{_OWNER_MARK}"):
            previous_owner = files.read_json(self.spark, f"{latest_dir}/{_OWNER_MARK}")
            files.rename(
                self.spark, latest_dir, f"{self.folder}/{previous_owner}/{_EXPORTS}"
            )
        files.rename(self.spark, exports_dir, latest_dir)

    def _attempts(self) -> list[re.Match]:
        return self._listed() if self._tracked is None else self._tracked

    def _listed(self) -> list[re.Match]:
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch, files.child_names(self.spark, self.folder)
        )
        return [match for match in matches if match]


def resolve_output_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return ``<output_dir>/<name>``, or a unique path on shared storage if ``output_dir`` is not set."""
    return f"{output_dir}/{name}" if output_dir else make_unique_path(spark, name)


def publish(
    spark: SparkSession, output_dir: str | None, name: str
) -> AbstractContextManager[Edition]:
    """Return a context manager that publishes the next version of the output ``name``."""
    return Editions(spark, output_dir, name).publish()
