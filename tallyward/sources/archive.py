"""Access to the datasets in a job's input directory."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from tallyward import schemas
from tallyward.operators.common.relational import spread
from tallyward.operators.ingest.catalog import parse_entries
from tallyward.operators.ingest.delivery import Delivery
from tallyward.session import tune_session_for_size
from tallyward.sources import native
from tallyward.sources.catalog_json import scan_catalog
from tallyward.sources.database import Database
from tallyward.sources.folders import Folder
from tallyward.sources.loose_files import scan_csv_files, stream_files
from tallyward.sources.replay import replay_as_stream
from tallyward.sources.tables import create_empty_df


class Input(NamedTuple):
    """An input's Parquet schema and the reader for its native file or directory, `<name><extension>`."""

    schema: str
    scan: Callable[[SparkSession, str], DataFrame]
    extension: str = ""


INPUTS = {
    "election_catalog": Input(schemas.CATALOG_ENTRIES, scan_catalog, ".json"),
    "manual_elections": Input(schemas.CATALOG_ENTRIES, scan_catalog, ".json"),
    "catalog_patches": Input(
        schemas.CATALOG_PATCHES_SCHEMA,
        partial(native.scan_list, schema=schemas.CATALOG_PATCHES_SCHEMA),
        ".csv",
    ),
    "election_pages": Input(schemas.ELECTION_PAGES_SCHEMA, native.scan_pages),
    "contest_files": Input(schemas.CONTEST_FILES_SCHEMA, scan_csv_files),
    "raw_contest_files": Input(schemas.RAW_CONTEST_FILES_SCHEMA, scan_csv_files),
    "boundary_layers": Input(schemas.BOUNDARY_LAYERS_SCHEMA, native.scan_layers),
    "turnout_sheet": Input(
        schemas.TURNOUT_SHEET_SCHEMA, native.scan_turnout_csv, ".csv"
    ),
    "precinct_reports": Input(schemas.PRECINCT_REPORTS_SCHEMA, native.scan_reports),
}


class Archive:
    """Reads each input from `<name>.parquet` if it exists, falling back to its native format.

    Election offices deliver raw files. Packing them into Parquet, one row per file or part, allows millions
    to be read without listing or opening each one. A job's output directory is also a valid archive, so
    reports can run directly on a built database.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._folder = Folder(spark, self.root)

    @classmethod
    def fitted(
        cls, spark: SparkSession, root: str, database_root: str | None = None
    ) -> Self:
        """Open the archive in a session tuned for the largest results table in `root` or `database_root`."""
        folders = [Folder(spark, str(path)) for path in (root, database_root) if path]
        names = "election_results", "election_results.parquet"
        return cls(
            tune_session_for_size(
                spark, max(folder.size_of(name) for folder in folders for name in names)
            ),
            root,
        )

    def has(self, name: str) -> bool:
        """Return whether the table `name` exists in either Parquet or native format."""
        extension = INPUTS[name].extension if name in INPUTS else ""
        return self._is_packed(name) or self._folder.has(name + extension)

    def read_if_present(self, name: str) -> DataFrame:
        """Read one of `INPUTS`, or return an empty DataFrame if it is missing."""
        return (
            self._read(name)
            if self.has(name)
            else create_empty_df(self.spark, INPUTS[name].schema)
        )

    def pack(self, output_dir: str) -> list[str]:
        """Write each available input to a new `<output_dir>/<name>.parquet` and return the names written."""
        names = [name for name in INPUTS if self.has(name)]
        for name in names:
            self._read(name).hint("rebalance").write.parquet(
                f"{output_dir}/{name}.parquet"
            )
        return names

    def results(self) -> DataFrame:
        """Read the results table, with one row per election, contest, precinct and option.

        The DataFrame, and any derived from it, is bound to the tuned session from `fitted`.
        """
        archive = self.fitted(self.spark, self.root)
        if self._is_packed("election_results"):
            return archive._packed("election_results", schemas.RESULTS_SCHEMA)
        return Database(archive.spark, self.root).results.read()

    def results_if_present(self) -> DataFrame:
        """Read the results used to seed a new database, or return an empty DataFrame if missing."""
        return (
            self.results()
            if self.has("election_results")
            else create_empty_df(self.spark, schemas.RESULTS_SCHEMA)
        )

    def boundaries_if_present(self) -> DataFrame:
        """Read the boundaries used to seed a new database, or return an empty DataFrame if missing."""
        is_present = self.has("precinct_geometries")
        return (
            self.boundaries()
            if is_present
            else create_empty_df(self.spark, schemas.BOUNDARIES_SCHEMA)
        )

    def boundaries(self) -> DataFrame:
        """Read the boundaries table, with one row per precinct and vintage."""
        if self._is_packed("precinct_geometries"):
            return self._packed("precinct_geometries", schemas.BOUNDARIES_SCHEMA)
        return Database(self.spark, self.root).boundaries.read()

    def boundary_shapes(self) -> DataFrame:
        """Read the boundaries, repartitioned across all cores for jobs that parse their geometries."""
        return spread(self.boundaries(), "precinct_geometry_id")

    def catalog(self) -> DataFrame:
        """The catalog's entries. Native form: `election_catalog.json`, or the catalog that a job wrote."""
        if self.has("election_catalog"):
            return self._read("election_catalog")
        return Database(self.spark, self.root).catalog()

    def elections(self) -> DataFrame:
        """Read and parse the catalog."""
        return parse_entries(self.catalog())

    def manual_elections(self) -> DataFrame:
        """Hand-written catalog entries, if there are any. Native form: `manual_elections.json`."""
        return self.read_if_present("manual_elections")

    def patches(self) -> DataFrame:
        """Corrections to the catalog, if there are any. Native form: `catalog_patches.csv`."""
        return self.read_if_present("catalog_patches")

    def pages(self) -> DataFrame:
        """Read saved results website pages. Native format: `election_pages/`; see `native.scan_pages`."""
        return spread(self._read("election_pages"), "election_key")

    def contest_files(self) -> DataFrame:
        """Keyed wide CSV files. Native form: `contest_files/output/<election>/<contest>.csv`.

        Without those, it is the files that `key_contest_files` published here.
        """
        if not self.has("contest_files") and self.has("keyed_files"):
            return scan_csv_files(
                self.spark, Database(self.spark, self.root).edition("keyed_files")
            )
        return spread(self._read("contest_files"), "file_path")

    def delivery(self) -> Delivery:
        """Build a `Delivery` from `contest_files` and the parsed catalog."""
        return Delivery.of(self.contest_files(), self.elections())

    def raw_contest_files(self) -> DataFrame:
        """Read wide CSV files that have no precinct key yet. The layout matches `contest_files`."""
        return self._read("raw_contest_files").drop("modified_at")

    def layers(self) -> DataFrame:
        """GeoJSON files with their years. Native form: `boundary_layers/`, see `native.scan_layers`."""
        layers_df = self._read("boundary_layers")
        all_unsplit = layers_df.filter("lines_before > 0").isEmpty()
        return spread(
            layers_df.drop("lines_before") if all_unsplit else layers_df, "file_path"
        )

    def turnout_sheet(self) -> DataFrame:
        """The merged turnout sheet. Native form: `turnout_sheet.csv`."""
        return self._read("turnout_sheet")

    def reports(self) -> DataFrame:
        """Read election-night reports. Native format: JSON Lines files in `precinct_reports/`."""
        return self._read("precinct_reports")

    def arriving_contest_files(self, staging_dir: str) -> DataFrame:
        """Stream `contest_files` from its directory or, if packed, replay it through `staging_dir`."""
        if self._is_packed("contest_files"):
            return replay_as_stream(
                self._read("contest_files"), "modified_at", staging_dir
            )
        return stream_files(self.spark, f"{self.root}/contest_files")

    def arriving_reports(self, staging_dir: str) -> DataFrame:
        """Stream `reports` from its directory or, if packed, replay it through `staging_dir`."""
        if self._is_packed("precinct_reports"):
            return replay_as_stream(self.reports(), "received_at", staging_dir)
        return native.stream_reports(self.spark, f"{self.root}/precinct_reports")

    def _is_packed(self, name: str) -> bool:
        return self._folder.has(f"{name}.parquet")

    def _packed(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}.parquet")

    def _read(self, name: str) -> DataFrame:
        schema, scan, extension = INPUTS[name]
        if self._is_packed(name):
            return self._packed(name, schema)
        return scan(self.spark, f"{self.root}/{name}{extension}")
