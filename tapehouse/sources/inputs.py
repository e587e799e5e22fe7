"""Read input tables with their declared schemas."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators.sizes import repartition_if_small
from tapehouse.sources import schemas
from tapehouse.sources.spec import TableSpec


class RawTables(ABC):
    """Base class for a source of the five raw tables: an input folder or a warehouse."""

    @abstractmethod
    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table as a DataFrame."""

    @property
    def stocks(self) -> DataFrame:
        """The raw stocks."""
        return self.read(schemas.RAW_STOCKS)

    @property
    def accounts(self) -> DataFrame:
        """The raw accounts."""
        return self.read(schemas.RAW_ACCOUNTS)

    @property
    def orders(self) -> DataFrame:
        """The raw orders."""
        return self.read(schemas.RAW_ORDERS)

    @property
    def trades(self) -> DataFrame:
        """The raw trades."""
        return self.read(schemas.RAW_TRADES)

    @property
    def prices(self) -> DataFrame:
        """The raw daily bars."""
        return self.read(schemas.RAW_DAILY_PRICES)


@dataclass(frozen=True)
class InputFolder(RawTables):
    """A folder that stores each input table as a file or subfolder named ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def location(self, spec: TableSpec) -> str:
        """Return the path of a table."""
        return f"{self.path}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table from Parquet with its declared schema."""
        return self.spark.read.schema(spec.ddl).parquet(self.location(spec))

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, processing the oldest files first."""
        # Raise maxFileAge so files copied in with an old modification time are not skipped.
        reader = self.spark.readStream.schema(spec.ddl).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A literal path must be a folder, whereas a glob pattern also matches a single file.
        return reader.parquet(f"{self.path}/{{{spec.name}.parquet}}")

    @property
    def feeds(self) -> dict[str, DataFrame]:
        """The four feeds, keyed by target raw table name."""
        return {
            target: self.read(feed) for target, feed in schemas.FEED_BY_TABLE.items()
        }

    @property
    def payloads(self) -> DataFrame:
        """The vendor responses, repartitioned if needed for parallel parsing."""
        return repartition_if_small(self.read(schemas.PRICE_PAYLOADS))

    @property
    def archived_bars(self) -> DataFrame:
        """The unrounded bars from earlier fetches."""
        return self.read(schemas.ARCHIVED_BARS)
