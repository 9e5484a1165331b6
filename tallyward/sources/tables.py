"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones are durable. Instead, each write goes
to a new folder, and a versioned manifest then lists the folders that make up the table. Failed or rejected
writes are never added to a manifest. Nothing is deleted, and a single writer per table is assumed.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyward.sources.folders import Folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ValidationError(RuntimeError):
    """Raised when staged rows fail validation and are not committed."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Version 0 means the table does not exist yet."""

    number: int = 0
    schema: StructType | None = None
    folders: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in fields])
        .limit(0)
    )


class Table:
    """A versioned table at `path`, optionally partitioned by one integer column."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self.version = self._latest_version()

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    @property
    def progress(self) -> dict[str, Any]:
        """Job progress metadata recorded by the latest commit."""
        return self.version.progress

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        if not self.exists:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self.scan(self.version.folders, self.version.schema)

    def as_sql(self) -> str:
        """Return SQL that reads a partitioned table's latest commit at query time, pruning other folders."""
        if not self.version.folders:
            # Spark needs at least one file under the path to infer the schema.
            placeholder_path = f"{self.path}/data/write_id=empty/{self.partition_by}=0"
            self.read().drop(self.partition_by).write.parquet(
                placeholder_path, mode="ignore"
            )
        root = self._folder.location.replace("`", "``")
        columns = ", ".join(
            f"cast({name} as {dtype}) as {name}" for name, dtype in self.read().dtypes
        )
        folders_expr = "from_json(max_by(value, _metadata.file_name), 'folders array<string>').folders"
        partition_expr = f"'/{self.partition_by}=' || coalesce(string({self.partition_by}), '{_NULL_PARTITION}')"
        return f"""
            select {columns} from parquet.`{root}/data`
            where array_contains((select {folders_expr} from text.`{root}/versions`),
                                 'write_id=' || write_id || {partition_expr})"""

    def replace(self, rows: DataFrame, **progress: Any) -> DataFrame:
        """Atomically overwrite the table with `rows` and return the new snapshot."""
        self.commit(self.stage(rows), rows.schema, **progress)
        return self.read()

    def seed(self, rows: Callable[[], DataFrame]) -> None:
        """Create the table from `rows()` if it does not exist."""
        if not self.exists:
            self.replace(rows())

    def stage(self, rows: DataFrame) -> list[str]:
        """Write `rows` without committing, and return the staged folders for `scan` and `commit`."""
        write_folder = f"write_id=w{uuid.uuid4().hex}"
        rows.write.parquet(
            f"{self.path}/data/{write_folder}", partitionBy=self.partition_by
        )
        if self.partition_by is None:
            return [write_folder]
        return [
            f"{write_folder}/{partition}"
            for partition in self._folder.names_in(f"data/{write_folder}")
        ]

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given folders, whether or not they are committed."""
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(
            *[f"{self.path}/data/{folder}" for folder in folders]
        ).select(*schema.names)

    def commit(
        self, folders: Sequence[str], schema: StructType, **progress: Any
    ) -> None:
        """Atomically commit `folders` as the table's contents, together with `progress`."""
        version = TableVersion(self.version.number + 1, schema, list(folders), progress)
        manifest = {
            "schema": schema.jsonValue(),
            "folders": version.folders,
            "progress": progress,
        }
        self._folder.add_note(
            f"versions/{version.number:012d}.json", json.dumps(manifest)
        )
        self.version = version

    def folders_outside(self, partitions: Iterable[int | None]) -> list[str]:
        """Return the committed folders, excluding those of the given partition values."""
        values = (_NULL_PARTITION if value is None else value for value in partitions)
        suffixes = tuple(f"/{self.partition_by}={value}" for value in values)
        return [
            folder for folder in self.version.folders if not folder.endswith(suffixes)
        ]

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned writes, except those that `progress` lists as `staged` for a restart."""
        referenced_folders = [*self.version.folders, *self.progress.get("staged", [])]
        in_use = {folder.partition("/")[0] for folder in referenced_folders}
        return [
            f"{self.path}/data/{name}"
            for name in self._folder.names_in("data")
            if name not in in_use
        ]

    def _latest_version(self) -> TableVersion:
        manifest_names = self._folder.names_in("versions")
        if not manifest_names:
            return TableVersion()
        manifest = json.loads(self._folder.read_note(f"versions/{manifest_names[-1]}"))
        number = int(manifest_names[-1].removesuffix(".json"))
        return TableVersion(
            number,
            StructType.fromJson(manifest["schema"]),
            manifest["folders"],
            manifest["progress"],
        )
