"""Read a job's input tables from a folder or a catalog schema."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from duecast import schema
from duecast.session import apply_query_settings
from duecast.sources.catalog import CatalogSchema
from duecast.sources.folders import Folder, escape_glob
from duecast.sources.store import TableStore

CATALOG_PREFIX = "catalog:"
# Persisted layers to fall back to when an input table is missing.
_INPUT_TO_LAYER = {"upload_rows": schema.RAW, "bronze_accounts": schema.BRONZE}


class MissingInputError(LookupError):
    """Raised when an input is missing or has no data to process."""


def read_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a Parquet table. Passing ``columns`` avoids a schema inference job."""
    reader = spark.read.schema(schema.to_ddl(columns)) if columns else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(f"there is no input table at {path}") from error
        raise


class Inputs:
    """Reader for one source. Tunes the session for wide tables with ``apply_query_settings``.

    A source is a folder of ``<name>.parquet`` tables (files or folders), the output folder of
    upstream jobs, or ``catalog:<schema>``. Streaming reads support only the first kind.
    ``files_per_batch`` limits the number of new files per micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str, files_per_batch: int = 10_000):
        self.spark = apply_query_settings(spark)
        self.folder = str(folder).rstrip("/")
        self.files_per_batch = files_per_batch
        self.catalog = None
        if self.folder.startswith(CATALOG_PREFIX):
            self.catalog = CatalogSchema(
                spark, self.folder.removeprefix(CATALOG_PREFIX)
            )

    def has(self, name: str) -> bool:
        """Return whether the named table exists in the source."""
        if self.catalog:
            return self.catalog.has(name)
        return self._has_file(name) or TableStore(self.spark, self.folder).has(name)

    def layer(self, name: str) -> DataFrame | None:
        """Read a persisted layer, or return ``None`` if it does not exist."""
        return self._table(name) if self.has(name) else None

    def accounts(self) -> DataFrame:
        """Read the accounts table with the bronze schema."""
        return self._table("bronze_accounts", schema.BRONZE_COLUMNS)

    def accounts_as_stored(self) -> DataFrame:
        """Read the accounts table with its stored schema, for schema validation."""
        return self._table("bronze_accounts")

    def uploads(self) -> DataFrame:
        """Read uploaded spreadsheet rows with their original column names."""
        return self._table("upload_rows")

    def csv_lines(self) -> DataFrame:
        """Read delivered CSV files as one row per line."""
        return self._table("csv_lines", schema.CSV_LINE_COLUMNS)

    def events(self) -> DataFrame:
        """Read all credit application events received so far."""
        return self._table("application_events", schema.EVENT_COLUMNS)

    def requests(self) -> DataFrame:
        """Read scoring service requests with their JSON bodies."""
        return self._table("scoring_requests", schema.REQUEST_COLUMNS)

    def predictions(self) -> DataFrame:
        """Read logged model scores and their actual outcomes."""
        return self._table("prediction_log", schema.PREDICTION_LOG_COLUMNS)

    def model_nodes(self) -> DataFrame:
        """Read the deployed model's trees as one row per node."""
        return self._table("model_nodes", schema.MODEL_NODE_COLUMNS)

    def event_stream(self) -> DataFrame:
        """Stream credit application events as new files arrive."""
        return self._stream("application_events", schema.EVENT_COLUMNS)

    def csv_line_stream(self) -> DataFrame:
        """Stream CSV lines. Each micro-batch reads all new data, so no CSV file spans batches."""
        return self._stream("csv_lines", schema.CSV_LINE_COLUMNS, whole=True)

    def request_stream(self) -> DataFrame:
        """Stream scoring requests as new files arrive."""
        return self._stream("scoring_requests", schema.REQUEST_COLUMNS)

    def _has_file(self, name: str) -> bool:
        return not self.catalog and Folder(self.spark, self.folder).has(
            f"{name}.parquet"
        )

    def _table(self, name: str, columns: Mapping[str, str] | None = None) -> DataFrame:
        if self._has_file(name):
            return read_parquet(
                self.spark, f"{escape_glob(self.folder)}/{name}.parquet", columns
            )
        if self.has(name):
            df = (self.catalog or TableStore(self.spark, self.folder)).read(name)
            return df.select(*columns) if columns else df
        if name in _INPUT_TO_LAYER and self.has(_INPUT_TO_LAYER[name]):
            return self._table(_INPUT_TO_LAYER[name], columns)
        raise MissingInputError(f"there is no input table {name} in {self.folder}")

    def _stream(
        self, name: str, columns: Mapping[str, str], whole: bool = False
    ) -> DataFrame:
        if not self._has_file(name):
            raise MissingInputError(
                f"there is no input table at {self.folder}/{name}.parquet"
            )
        # The streaming file source rejects a single file's path but accepts a glob that matches it.
        pattern = f"{escape_glob(self.folder)}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(schema.to_ddl(columns))
        rate_limit_options = (
            {} if whole else {"maxFilesPerTrigger": self.files_per_batch}
        )
        return reader.options(**rate_limit_options).parquet(pattern)
