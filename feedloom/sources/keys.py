"""The keys that a warehouse holds, stored so that a change check need not move them.

Every load looks up the feed's keys among all stored ones. Read from the warehouse, that is a scan
and a shuffle that grow with the table. A :class:`KeyTable` keeps the keys in buckets by
``posting_id``, so only the feed's keys travel to them. It also remembers the greatest id that it
has seen. What the warehouse gained since then is all that it has to read to catch up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.contract import ID_COLUMN, KEY_COLUMN
from feedloom.sources.warehouse import Warehouse

LAST_ID = "feedloom.last_id"


@dataclass
class KeyTable:
    """A catalog table ``name`` with one column, in ``buckets`` buckets sorted by key.

    The number of buckets is fixed when the table is made. Take at least as many as
    ``spark.sql.shuffle.partitions``, or Spark shuffles the keys after all, and enough that a bucket
    fits in a task: 1,000 buckets hold 10 billion keys of 32 characters in files of about 300 MB.
    """

    name: str
    buckets: int = 200

    def last_id(self, spark: SparkSession) -> int:
        """The greatest warehouse id whose key is stored, 0 for a new table."""
        if not spark.catalog.tableExists(self.name):
            return 0
        properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}
        return int(properties.get(LAST_ID, 0))

    def catch_up(self, spark: SparkSession, warehouse: Warehouse) -> int:
        """Adds the keys of all rows appended since the last call; returns the greatest id.

        The id is noted after the keys. If a run stops in between, the next one adds some keys
        again, which changes no lookup.
        """
        last = self.last_id(spark)
        added = warehouse.read(spark).where(F.col(ID_COLUMN) > F.lit(last))
        greatest = added.agg(F.max(ID_COLUMN)).first()[0]
        if greatest is None and spark.catalog.tableExists(self.name):
            return last
        keys = added.where((F.col(ID_COLUMN) <= F.lit(greatest or 0)) & F.col(KEY_COLUMN).isNotNull()).select(KEY_COLUMN)
        # One task per bucket writes one sorted file.
        keys.repartition(self.buckets, KEY_COLUMN).write.mode("append").format("parquet").bucketBy(self.buckets, KEY_COLUMN).sortBy(
            KEY_COLUMN
        ).saveAsTable(self.name)
        last = int(greatest or last)
        spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{LAST_ID}' = '{last}')")
        return last

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)
