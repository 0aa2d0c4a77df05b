"""Corpus input tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType, StringType

from countinghouse.session import get_size_setting
from countinghouse.sources.filesystem import get_input_bytes
from countinghouse.sources.inputs import read_table
from countinghouse.sources.schemas import InputTable, define_input_table

DOCUMENTS = define_input_table(
    "documents",
    doc_id=LongType(),
    text=StringType(),
    lang=StringType(),
    source=StringType(),
    n_chars=LongType(),
)
LABELS = define_input_table("labels", doc_id=LongType(), toxic=IntegerType())
BENCHMARK = define_input_table("benchmark", item_id=LongType(), text=StringType())
PAGES = define_input_table(
    "pages", page_id=LongType(), url=StringType(), html=StringType()
)
EMBEDDINGS = define_input_table(
    "embeddings", vec_id=LongType(), embedding=ArrayType(FloatType())
)


def read_repartitioned(
    spark: SparkSession, data_dir: str, table: InputTable
) -> DataFrame:
    """Read a table, repartitioning it if needed so that text processing uses every core.

    A table of a few small files may have only one row group per file, which Spark cannot split, so
    it is repartitioned by id. Other tables are not shuffled. The rows are the same either way.
    """
    df = read_table(spark, data_dir, table)
    num_cores = spark.sparkContext.defaultParallelism
    threshold_bytes = num_cores * get_size_setting(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    if get_input_bytes(df) < threshold_bytes and len(df.inputFiles()) < num_cores:
        return df.repartition(num_cores, table.schema.names[0])
    return df
