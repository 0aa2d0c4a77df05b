"""Apply array functions to a column in size-bounded batches, and broadcast models to executors."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from countinghouse.llm.arrays import split_by_size, get_lengths
from countinghouse.session import apply_default_settings

# Bytes of text per call to an array function. Its working memory is tens of times larger.
SLICE_BYTES = 2 << 20
# By default, Arrow batches hold up to 64 MB of text, kept off-heap by both the JVM and Python.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3900k"}


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the size of their first column. An oversized value gets its own slice."""
    for batch in batches:
        for block in split_by_size(get_lengths(batch.column(0)), max_bytes):
            yield batch[block]


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` with small batches for long texts, unless the session sets a batch size."""
    apply_default_settings(df.sparkSession, SMALL_BATCH_CONF)
    return df.mapInArrow(func, schema)


def map_column(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep_cols: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``keep_cols`` plus the columns that ``func`` derives from ``input_col``, for every row.

    ``result_ddl`` declares the derived columns, and ``func`` returns one array for each. A derived
    column replaces a kept column of the same name. Other columns are not read, and nothing is shuffled.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = [
        column(name) for name in keep_cols if name.lower() not in result_schema.names
    ]
    input_df = df.select(column(input_col), *passthrough_cols)
    schema = StructType(input_df.schema.fields[1:] + result_schema.fields)
    names = schema.names
    result_arrow_schema = to_arrow_schema(result_schema)

    def derive_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            derived = pa.record_batch(
                list(func(batch.column(0))), schema=result_arrow_schema
            )
            yield pa.record_batch(batch.columns[1:] + derived.columns, names=names)

    renamed_df = input_df.toDF(*(f"c{i}" for i in range(len(passthrough_cols) + 1)))
    return map_batches(renamed_df, derive_columns, schema)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model together with its class. Each worker unpickles it once for all its tasks."""
    return spark.sparkContext.broadcast(_ModelPickleWrapper(model))


class _ModelPickleWrapper:
    """Wrapper that serialises a model with cloudpickle.

    Broadcasts use plain pickle, which would require the model's module on every executor.
    """

    def __init__(self, model: object):
        self.pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)
