"""Write a nested join as a flattened Parquet table.

Spark's Parquet writer encodes one value at a time, which dominates the cost of a high fan-out
join on wide rows. Here each task expands and encodes its rows column by column with Arrow instead.
"""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from loanloom.operators.frames import aggregate, create_local_dataframe
from loanloom.sources import product_files
from loanloom.sources.product_files import write_part

# Pickle the module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(product_files)

PRIMITIVE_TYPES = (
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "string",
)


def has_primitive_types(df: DataFrame) -> bool:
    """Return whether Arrow and Spark write all column types identically under any session config."""
    return all(data_type in PRIMITIVE_TYPES for _, data_type in df.dtypes)


def write_product(nested_df: DataFrame, output_dir: Path) -> StructType:
    """Write the flattened rows to a new folder mounted on all executors and return their schema.

    Files are named by partition ID, so task retries are idempotent.
    """
    fields = []
    for field in nested_df.schema:
        fields += (
            field.dataType.elementType
            if isinstance(field.dataType, ArrayType)
            else [field]
        )
    schema = StructType(fields).toNullable()
    column_names = schema.names

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = output_dir / f"part-{TaskContext.get().partitionId():05d}.parquet"
        yield pa.record_batch({"written": [write_part(batches, column_names, file)]})

    renamed_df = nested_df.toDF(
        *(f"c{index}" for index in range(len(nested_df.columns)))
    )
    write_status_df = renamed_df.mapInArrow(write_partition, "written boolean")
    if not aggregate(write_status_df, [], "count_if(written)").first()[0]:
        create_local_dataframe(nested_df.sparkSession, [], schema).write.parquet(
            f"file:{output_dir}"
        )
    return schema
