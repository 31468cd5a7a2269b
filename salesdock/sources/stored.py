"""Reading tables that may not have been written yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesdock.session import new_work_dir

# Most of what is stored are ids in hexadecimal digits, which this codec halves.
CODEC = "zstd"


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table without rows, which Spark knows to be empty when it plans."""
    return spark.createDataFrame([], schema).where(F.lit(False))


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing is there.  Any
    other error is raised, so a table that cannot be read never counts as empty."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty(spark, schema)


def keep(rows: DataFrame, label: str) -> DataFrame:
    """Rows written to a fresh work folder, for plans that read them more than once."""
    path = new_work_dir(rows.sparkSession, label)
    rows.write.option("compression", CODEC).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
