"""Save and load fitted models as small Parquet tables on any file system Spark can access."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def save_model(
    spark: SparkSession, path: str, schema: str, params: Mapping[str, object]
) -> None:
    """Write model parameters to a new single-row Parquet table."""
    table = pa.Table.from_pylist([params], to_arrow_schema(StructType.fromDDL(schema)))
    spark.createDataFrame(table).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> dict[str, object]:
    """Load the model parameters written by ``save_model``."""
    (params,) = spark.read.parquet(path).toArrow().to_pylist()
    return params
