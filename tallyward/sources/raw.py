"""The raw layer: the five source system tables, with no cleaning applied."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyward.schema import (
    BILLING,
    DIAGNOSES,
    ENCOUNTERS,
    PATIENTS,
    PROVIDERS,
    RAW_TABLES,
    Table,
)
from tallyward.sources.tables import SourceError, read_table, verify_tables


class RawLayer:
    """The raw tables, loaded lazily so that a job depends only on the tables it reads."""

    def __init__(self, open_table: Callable[[Table], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> RawLayer:
        """Create a raw layer from the tables stored in a folder."""
        return cls(lambda table: read_table(spark, folder, table, file_format))

    @classmethod
    def verified(
        cls,
        spark: SparkSession,
        folder: str,
        required_tables: Sequence[Table] = RAW_TABLES,
        file_format: str = "parquet",
    ) -> RawLayer:
        """Validate that all required tables and columns exist, then call ``read``.

        All jobs that overwrite existing output load their source through this method.
        """
        verify_tables(spark, folder, required_tables, file_format)
        return cls.read(spark, folder, file_format)

    @classmethod
    def of(cls, **dataframes: DataFrame) -> RawLayer:
        """Create a raw layer from DataFrames keyed by table name."""

        def open_table(table: Table) -> DataFrame:
            if table.name not in dataframes:
                raise SourceError(f"Table {table.name} is needed but was not given")
            return dataframes[table.name].select(table.columns)

        return cls(open_table)

    def table(self, table: Table) -> DataFrame:
        if table.name not in self._opened:
            self._opened[table.name] = self._open_table(table)
        return self._opened[table.name]

    def tables(self) -> dict[str, DataFrame]:
        return {table.name: self.table(table) for table in RAW_TABLES}

    @property
    def patients(self) -> DataFrame:
        return self.table(PATIENTS)

    @property
    def providers(self) -> DataFrame:
        return self.table(PROVIDERS)

    @property
    def encounters(self) -> DataFrame:
        return self.table(ENCOUNTERS)

    @property
    def diagnoses(self) -> DataFrame:
        return self.table(DIAGNOSES)

    @property
    def billing(self) -> DataFrame:
        return self.table(BILLING)
