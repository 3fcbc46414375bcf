"""Read and write Spark bucketed tables, with one folder per bucket.

Spark tracks bucketing only in its catalog. The reader and writer each register an external table and drop it
immediately, which leaves the data files intact, so the session's in-memory catalog is sufficient.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct
from pyspark.sql.types import StructType

# Internal columns, stored but hidden from readers. The key is a struct because struct equality matches null fields.
BUCKET = "bucket"
ROW_KEY = "row_key"


def add_row_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add the struct column used as the bucketing and join key."""
    return df.withColumn(ROW_KEY, struct(*key_columns))


def get_bucket_id(key_columns: Sequence[str], num_buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to the key, as a string column."""
    return pmod(F.hash(struct(*key_columns)), lit(num_buckets)).cast("string")


def save_buckets(
    df: DataFrame, key_columns: Sequence[str], num_buckets: int, path: str
) -> None:
    """Write the DataFrame to a new folder, bucketed and sorted by key."""
    writer = (
        add_row_key(df, key_columns)
        .withColumn(BUCKET, get_bucket_id(key_columns, num_buckets))
        .write.option("path", path)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.partitionBy(BUCKET).bucketBy(num_buckets, ROW_KEY).sortBy(
            ROW_KEY
        ).saveAsTable(table_name, "parquet")


def read_buckets(
    spark: SparkSession,
    schema: StructType,
    num_buckets: int,
    root: str,
    folders: Collection[str],
) -> DataFrame:
    """Read the given bucket folders under ``root`` as one table that needs no shuffle when joined on ``ROW_KEY``."""
    bucket_spec = (
        f"CLUSTERED BY ({ROW_KEY}) SORTED BY ({ROW_KEY}) INTO {num_buckets} BUCKETS"
    )
    relative_paths = ",".join(folder.removeprefix(f"{root}/") for folder in folders)
    with _temp_table_name(spark) as table_name:
        statement = f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {bucket_spec} LOCATION :folders"
        spark.sql(statement, args={"folders": f"{root}/{{{relative_paths}}}"})
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
