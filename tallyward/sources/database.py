"""Access to the tables and published files in a job's output directory."""

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.analysis import views
from tallyward.operators.geography.vintages import results_with_geometry
from tallyward.runtime import new_checkpoint_path
from tallyward.sources.catalog_json import scan_catalog, write_catalog
from tallyward.sources.folders import Folder
from tallyward.sources.tables import Table
from tallyward.sources.text_files import (
    NO_DELIMITERS,
    Delimiters,
    write_text_files,
    write_zip_files,
)


class Database:
    """Tables and published file sets under one root, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_checkpoint_path(spark, "database")
        )

    @cached_property
    def results(self) -> Table:
        return self.table("election_results", partition_by="year")

    @cached_property
    def boundaries(self) -> Table:
        return self.table("precinct_geometries", partition_by="valid_from_year")

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, f"{self.root}/{name}", partition_by)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table `name` and return the written rows."""
        return self.table(name).replace(rows)

    def publish_views(self) -> None:
        """Register temp views for the result summaries and, if boundaries exist, `results_with_geometry`."""
        results_df = self.results.read()
        for build_view in (
            views.election_summary,
            views.contest_summary,
            views.mapping_data,
        ):
            build_view(results_df).createOrReplaceTempView(build_view.__name__)
        if self.boundaries.exists:
            joined_df = results_with_geometry(results_df, self.boundaries.read())
            joined_df.createOrReplaceTempView("results_with_geometry")

    def register(self) -> None:
        """Register every table and view as a temp view of the same name."""
        for name in Folder(self.spark, self.root).names_in("."):
            if (table := self.table(name)).exists:
                table.read().createOrReplaceTempView(name)
        if self.results.exists:
            self.publish_views()

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories of all tables and file sets, including streaming output.

        Jobs never delete these, as they may still have active readers. They are safe to delete once unused.
        """
        root = Folder(self.spark, self.root)
        unused_paths = []
        for name in root.names_in("."):
            child_paths = [f"{name}/{child}" for child in root.names_in(name)]
            if f"{name}/editions" in child_paths:
                active_paths = {self.edition(name), f"{self.root}/{name}/editions"}
                unused_paths += {
                    f"{self.root}/{path}" for path in child_paths
                } - active_paths
            else:
                tables = (self.table(path) for path in [name, *child_paths])
                unused_paths += (
                    path
                    for table in tables
                    if table.exists
                    for path in table.unused_folders()
                )
        return sorted(unused_paths)

    def catalog(self) -> DataFrame:
        """Read the entries of the latest published catalog."""
        return scan_catalog(self.spark, self.edition("election_catalog"))

    def publish_catalog(self, elections_df: DataFrame) -> str:
        return self._publish(
            "election_catalog", lambda path: write_catalog(elections_df, path)
        )

    def publish_files(
        self,
        name: str,
        chunks_df: DataFrame,
        delimiters: Delimiters = NO_DELIMITERS,
        gzipped: bool = False,
    ) -> str:
        """Write (file_path, piece_no, text) rows as a new version of `name` and return its path."""
        return self._publish(
            name, lambda path: write_text_files(chunks_df, path, delimiters, gzipped)
        )

    def publish_zip_files(self, name: str, members: DataFrame) -> str:
        """Write (file_path, name, data) rows as a new version of `name` and return its path."""
        return self._publish(name, lambda path: write_zip_files(members, path))

    def edition(self, name: str) -> str:
        """Return the path of the latest committed version of the file set `name`."""
        folder = Folder(self.spark, f"{self.root}/{name}")
        versions = folder.names_in("editions")
        if not versions:
            raise FileNotFoundError(f"There is no {name} in {self.root}")
        return f"{self.root}/{name}/{folder.read_note(f'editions/{versions[-1]}')}"

    def _publish(self, name: str, write: Callable[[str], object]) -> str:
        write_id = uuid.uuid4().hex
        write(f"{self.root}/{name}/{write_id}")
        folder = Folder(self.spark, f"{self.root}/{name}")
        next_version = max(map(int, folder.names_in("editions")), default=0) + 1
        folder.add_note(f"editions/{next_version:012d}", write_id)
        return f"{self.root}/{name}/{write_id}"
