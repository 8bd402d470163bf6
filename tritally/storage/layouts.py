"""Table storage layouts other than plain Parquet."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tritally.storage.folders import Location


@contextmanager
def _temp_external_table(spark: SparkSession, path: str) -> Iterator[tuple[str, str]]:
    """Yield a unique table name and the qualified path. Drop the table on exit, keeping its files."""
    table_name = f"tritally_{uuid.uuid4().hex}"
    location = Location(spark, path)
    try:
        yield table_name, location.file_system.makeQualified(
            location.hadoop_path
        ).toString()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class Buckets:
    """Bucketed Parquet layout, which avoids a shuffle when grouping or joining by ``keys``."""

    count: int
    keys: Sequence[str]

    def number(self) -> Column:
        """Return the bucket ID that Spark assigns to each row."""
        return F.pmod(F.hash(*self.keys), F.lit(self.count))

    def write(self, df: DataFrame, path: str) -> None:
        """Write one file per bucket, unless a bucket is large enough to be split across tasks."""
        balanced_df = df.withColumn("_bucket", self.number()).hint(
            "rebalance", "_bucket"
        )
        writer = (
            balanced_df.drop("_bucket")
            .write.bucketBy(self.count, *self.keys)
            .sortBy(*self.keys)
        )
        with _temp_external_table(df.sparkSession, path) as (table_name, full_path):
            writer.saveAsTable(table_name, format="parquet", path=full_path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        with _temp_external_table(spark, path) as (table_name, full_path):
            escaped = full_path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet LOCATION '{escaped}' "
                f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.count} BUCKETS"
            )
            return spark.table(table_name)


@dataclass(frozen=True)
class TextFolders:
    """Headerless numeric CSV, partitioned by ``key`` into ``name=<key>.parts`` directories.

    Keys are percent-encoded, with ``~`` replacing ``%``, so the names are valid in any locale.
    """

    key: str

    @staticmethod
    def key_of(file_path: Column) -> Column:
        """Extract the partition key from a file path, or null if the path does not match."""
        encoded = F.regexp_extract_all(
            file_path, F.lit(r"/name=([\w.~-]*)\.parts/[^/]+$")
        )
        decoded = F.try_url_decode(F.translate(F.get(encoded, 0), "~", "%"))
        return F.when(file_path.contains(".parts/"), decoded)

    def write(self, df: DataFrame, path: str) -> None:
        encoded = F.url_encode(self.key)
        for char, replacement in (("+", "%20"), ("*", "%2A"), ("%", "~")):
            encoded = F.replace(encoded, F.lit(char), F.lit(replacement))
        line = F.concat_ws(",", *df.drop(self.key).columns)
        lines_df = df.select(
            F.concat(encoded, F.lit(".parts")).alias("name"), line.alias("value")
        )
        lines_df.hint("rebalance", "name").write.partitionBy("name").text(path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        data_schema = StructType([field for field in schema if field.name != self.key])
        df = spark.read.csv(path, data_schema, mode="FAILFAST")
        return df.withColumn(self.key, self.key_of(F.col("_metadata.file_path")))[
            schema.names
        ]


Layout = Buckets | TextFolders


def serialize_layout(layout: Layout) -> dict[str, Any]:
    return {"kind": type(layout).__name__, "fields": asdict(layout)}


def deserialize_layout(kind: str, fields: dict[str, Any]) -> Layout:
    return {"Buckets": Buckets, "TextFolders": TextFolders}[kind](**fields)
