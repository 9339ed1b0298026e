"""Reading silver, gold and control tables with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with exactly the declared columns, order and types.

    A table that has not been created yet reads as empty with the same schema.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
