"""The warehouse table and the Parquet stages between jobs.

A :class:`Warehouse` is either a Parquet folder (any Hadoop URI) or a JDBC table. A Parquet
warehouse can stand on read-only folders, whose rows it shows without copying them.
It is append-only: rows are added by column name and never updated or deleted.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from feedloom.contract import DATE_COLUMN, ID_COLUMN, KEY_COLUMN, Contract


@dataclass
class Warehouse:
    """Where loaded postings live.

    ``path`` names the Parquet folder that receives appended rows. ``base`` names folders
    whose rows belong to the table too but are never written to. For a JDBC table pass ``jdbc_url`` and ``table``
    plus connection ``options`` (user, password, driver, ...); those are handed to
    Spark and never logged. With ``num_partitions`` reads run in parallel, each over a range
    of ``partition_column`` (a number or date). Bounds that are not given are asked from the database. A new JDBC table declares its text columns with their
    ``VARCHAR`` widths; ``varchar_columns`` limits that to the named columns, for
    databases that refuse NULL in the ``VARCHAR`` columns Spark writes.
    """

    path: str | None = None
    base: tuple[str, ...] = ()
    jdbc_url: str | None = None
    table: str | None = None
    options: dict = field(default_factory=dict)
    partition_column: str | None = ID_COLUMN
    lower_bound: object = None
    upper_bound: object = None
    num_partitions: int | None = None
    varchar_columns: tuple[str, ...] | None = None

    @property
    def is_jdbc(self) -> bool:
        return self.jdbc_url is not None

    def _jdbc_reader(self, spark: SparkSession):
        reader = (
            spark.read.format("jdbc")
            .option("url", self.jdbc_url)
            .option("dbtable", self.table)
            .option("fetchsize", 10000)
            .options(**self.options)
        )
        return reader

    def _read_ranges(self, spark: SparkSession) -> DataFrame:
        """The table in ranges of the partition column; one range when it is empty."""
        table = self._jdbc_reader(spark).load()
        if not (self.partition_column and self.num_partitions):
            return table
        low, high = self.lower_bound, self.upper_bound
        if low is None or high is None:
            # Spark reads a name in the case in which the database reports it.
            name = next(c for c in table.columns if c.lower() == self.partition_column.lower())
            quoted = self._jdbc_reader(spark).option("dbtable", f'(SELECT MIN("{name}") AS LOW, MAX("{name}") AS HIGH FROM {self.table}) BOUNDS')
            low, high = quoted.load().first()
        if low is None:
            return table
        ranges = {"partitionColumn": self.partition_column, "lowerBound": str(low), "upperBound": str(high), "numPartitions": self.num_partitions}
        return self._jdbc_reader(spark).options(**ranges).load()

    def exists(self, spark: SparkSession) -> bool:
        try:
            self.read(spark).schema
            return True
        except AnalysisException:
            return False
        except Exception:  # a JDBC table that is absent raises a driver error
            if self.is_jdbc:
                return False
            raise

    def read(self, spark: SparkSession) -> DataFrame:
        if self.is_jdbc:
            return self._read_ranges(spark)
        if self.base:
            return spark.read.schema(self._base_schema(spark)).parquet(*self.base, self.path)
        return spark.read.parquet(self.path)

    def _base_schema(self, spark: SparkSession) -> T.StructType:
        return spark.read.parquet(*self.base).schema

    def read_appended(self, spark: SparkSession) -> DataFrame:
        """The rows outside the read-only folders; all rows where there are none."""
        if self.base:
            return spark.read.schema(self._base_schema(spark)).parquet(self.path)
        return self.read(spark)


def ensure_table(spark: SparkSession, target: Warehouse, contract: Contract) -> bool:
    """Creates the table from the contract when it is absent; returns True if it did.

    An existing table is never altered or emptied.
    """
    if target.exists(spark):
        return False
    schema = target._base_schema(spark) if target.base else contract.target_schema(with_id=True)
    empty = spark.createDataFrame([], schema)
    if target.is_jdbc:
        writer = (
            empty.write.format("jdbc")
            .option("url", target.jdbc_url)
            .option("dbtable", target.table)
            .options(**target.options)
        )
        types = contract.jdbc_column_types(target.varchar_columns)
        if types:
            writer = writer.option("createTableColumnTypes", types)
        writer.mode("ignore").save()
    else:
        empty.write.mode("ignore").parquet(target.path)
    return True


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects ``schema``'s columns from ``df`` by name, cast to the table's types."""
    cols = set(df.columns)
    return df.select(
        [
            (F.col(f"`{f.name}`") if f.name in cols else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema.fields
        ]
    )


def append_rows(spark: SparkSession, df: DataFrame, target: Warehouse) -> None:
    """Appends ``df`` by column name, cast to the existing table's column types."""
    aligned = align_to(df, target.read(spark).schema)
    if target.is_jdbc:
        (
            aligned.write.format("jdbc")
            .option("url", target.jdbc_url)
            .option("dbtable", target.table)
            .options(**target.options)
            .mode("append")
            .save()
        )
    else:
        aligned.write.mode("append").parquet(target.path)


def read_history(
    spark: SparkSession,
    target: Warehouse,
    window: tuple | None = None,
    columns: tuple[str, ...] = (KEY_COLUMN, DATE_COLUMN),
) -> DataFrame:
    """Warehouse rows inside an inclusive date window (all rows when ``window`` is None).

    Only ``columns`` are read, and the date bounds are pushed to the source.
    """
    df = target.read(spark)
    if window is not None:
        start, end = window
        df = df.where(F.col(DATE_COLUMN).between(F.lit(start), F.lit(end)))
    return df.select(*columns)


def max_id(spark: SparkSession, target: Warehouse) -> int:
    """The greatest id in the warehouse, 0 when it is empty."""
    value = target.read(spark).agg(F.max(ID_COLUMN)).first()[0]
    return int(value or 0)


def skip_if_empty(df: DataFrame, action) -> bool:
    """Runs ``action(df)`` unless ``df`` has no rows; returns whether it ran.

    Meant for writes to external systems, where an empty write still opens
    connections or creates files.
    """
    if df.isEmpty():
        return False
    action(df)
    return True


def write_stage(df: DataFrame, path: str) -> None:
    """Replaces a staged dataset; an empty input still writes its schema."""
    df.write.mode("overwrite").parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
