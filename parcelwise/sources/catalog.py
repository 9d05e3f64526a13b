"""The table catalog: load raw tables by name with their declared types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.sources.schemas import SCHEMAS, TABLES


class MissingColumnError(ValueError):
    """A source lacks a declared column."""


def conform(df: DataFrame, table: str, source: str = "") -> DataFrame:
    """Bind ``df``'s columns by name to the declared schema of ``table``.

    Each declared column is selected by name and cast to its declared type;
    extra columns are dropped.  A missing column raises at once, before any
    Spark job runs.
    """
    schema = SCHEMAS[table]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        where = f" in {source}" if source else ""
        raise MissingColumnError(f"{table}{where} lacks declared column(s): {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one Parquet table of the catalog with its declared types."""
    path = table_path(base_dir, table)
    return conform(spark.read.parquet(path), table, path)


class Catalog:
    """Lazy mapping of table name to typed DataFrame over one input folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise KeyError(table)
        if table not in self._tables:
            self._tables[table] = load_table(self.spark, self.base_dir, table)
        return self._tables[table]

    def load_all(self) -> dict[str, DataFrame]:
        return {t: self[t] for t in TABLES}


def catalog_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with the number of stored rows, exact copies included."""
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


LOAD_CATALOG_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in TABLES
)
