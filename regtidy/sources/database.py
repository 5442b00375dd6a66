"""Reading a registry table from a relational database over JDBC.

The read is split into ``num_partitions`` range queries on a numeric or date
column, so a large table is read by many tasks in parallel instead of one
connection. Column types come from the database; the primary key, which JDBC
does not expose to Spark, is passed in and recorded in the column metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_database_table(spark: SparkSession, url: str, table: str, primary_key: list[str],
                        partition_column: str, lower: int, upper: int, num_partitions: int,
                        properties: dict[str, str] | None = None) -> DataFrame:
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                         numPartitions=num_partitions, properties=properties or {})
    return df.select(*[
        F.col(c).alias(c, metadata={"primary_key": True}) if c in primary_key else F.col(c) for c in df.columns
    ])
