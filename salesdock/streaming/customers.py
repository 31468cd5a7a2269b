"""The customer change feed applied as a stream to the type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesdock import schemas
from salesdock.plans import history
from salesdock.streaming.orders import _run
from salesdock.streaming.sinks import BatchTable

HISTORY = schemas.struct(
    ("customer_id", T.StringType()), ("full_name", T.StringType()), ("email", T.StringType()),
    ("city", T.StringType()), ("age_group", T.StringType()), ("valid_from", T.DateType()),
    ("valid_to", T.DateType()), ("is_current", T.BooleanType()),
)
CHANGES = schemas.struct(
    ("customer_id", T.StringType()), ("full_name", T.StringType()), ("email", T.StringType()),
    ("city", T.StringType()), ("age_group", T.StringType()), ("day", T.DateType()),
    ("changed_at", T.TimestampNTZType()),
)


def read_change_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(schemas.CUSTOMER_UPDATES).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def apply_change_stream(spark: SparkSession, stream: DataFrame, dimension: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Keep the customer history current as changes stream in.

    Usable changes of each batch go to a change log; the history of only the
    customers they touch is rebuilt from their first version and all their
    logged changes, and takes the place of the versions that an earlier batch
    wrote for them.  The result does not depend on how the changes were cut into
    batches, and a repeated batch replaces its own rows.
    """
    changes = BatchTable(spark, f"{root}/changes", CHANGES)
    versions = BatchTable(spark, f"{root}/history", HISTORY)
    firsts = dimension.select("customer_id", "full_name", "email", "city", "age_group", "valid_from")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        changes.write(history.clean_changes(batch, dimension).dropDuplicates(), epoch_id)
        logged = changes.read_all()
        touched = logged.where(F.col("batch_id") == epoch_id).select("customer_id").distinct()
        versions.write(history.customer_history(
            firsts.join(touched, "customer_id", "left_semi"),
            logged.drop("batch_id").distinct().join(touched, "customer_id", "left_semi"),
        ), epoch_id)

    _run(stream, handle, checkpoint)
    changed = versions.latest("customer_id")
    unchanged = firsts.join(changed.select("customer_id").distinct(), "customer_id", "left_anti")
    return changed.unionByName(history.customer_history(unchanged, spark.createDataFrame([], CHANGES)).select(*HISTORY.names))
