"""Output tables bucketed by league, so readers can avoid a shuffle.

Spark reads bucketing metadata only from its catalog. Here the bucket count is stored in the table's
manifest, and a temporary catalog entry is registered only while writing or opening the table.
This lets any session use the buckets, with or without a shared metastore.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scorebook.sources.written import WrittenTable


class BucketedTable(WrittenTable):
    """A table bucketed by league, with one row per key and one file per bucket."""

    @property
    def buckets(self) -> int | None:
        """The number of buckets, or None if the folder does not contain a bucketed table."""
        return self.progress.get("buckets") if "buckets" in self.parts else None

    def replace_in_buckets(
        self, df: DataFrame, key_columns: Sequence[str], num_buckets: int
    ) -> None:
        """Overwrite the table with `df`, sorted by `key_columns`, which must be a unique key."""
        if num_buckets < 1:
            raise ValueError("a table needs at least one bucket")
        target = self._new_folder("rows")
        writer = df.repartition(num_buckets, "league_key").write.bucketBy(
            num_buckets, "league_key"
        )
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.sortBy(*key_columns).saveAsTable(
                table_name, "parquet", path=target.qualified()
            )
        self._commit(df, {"buckets": target.name}, self.parts, {"buckets": num_buckets})

    def read(self) -> DataFrame:
        """Read the table so that Spark can group and join by league without a shuffle."""
        spark = self.folder.spark
        with _temporary_table_name(spark) as table_name:
            path = (self.folder / self._note["parts"]["buckets"]).qualified()
            escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE {table_name} ({self._schema().toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY (league_key) INTO {self.buckets} BUCKETS LOCATION '{escaped_path}'"
            )
            # This also drops the key's table qualifier, which would make a union lose bucketing.
            return spark.table(table_name).withMetadata(
                "league_key", {"bucketed": True}
            )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    table_name = f"scorebook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
