"""What several corpus operators share: table access, checkpoints, row positions, samples."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

#: monotonically_increasing_id() keeps a row's place inside its partition in the low 33 bits.
_PLACE_BITS = 33


#: Rows that pass to a Python worker at once; texts are long, and a worker holds several copies of a batch.
BATCH_ROWS = 1_000


def small_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batches to ``BATCH_ROWS``, to bound the memory of Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table under ``data_dir``; also makes the session's Arrow batches small."""
    small_batches(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    It is ``spark.checkpoint.dir``. A local session without one gets a temporary folder; a
    cluster session without one is an error, as executors could not see each other's files.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, its lineage cut."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def with_positions(df: DataFrame, position: str) -> DataFrame:
    """Add ``position``: 0, 1, 2, ... over all rows, in partition order.

    ``df`` must be checkpointed, so that each partition returns the same rows in the same
    order whenever it is read. Only one count for each partition is brought together.
    """
    row = F.monotonically_increasing_id()
    parts = df.select(F.shiftright(row, _PLACE_BITS).alias("_part")).groupBy("_part").count()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("_part"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    placed = df.withColumn("_row", row).withColumn("_part", F.shiftright("_row", _PLACE_BITS))
    place = F.col("_row").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return (placed.join(F.broadcast(starts), "_part")
            .withColumn(position, F.col("_start") + place).drop("_part", "_row", "_start"))


def hash_sample(df: DataFrame, by: Column, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``: those whose hash of ``by`` is smallest, so repeatable."""
    return df.orderBy(F.xxhash64(by), by).limit(rows)


def text_function(rows: Callable[[list[str | None]], Iterable[tuple]], fields: str) -> Callable[[Column], Column]:
    """A column function: ``rows`` gets a batch of texts and returns one tuple of ``fields`` for each.

    Texts pass to Python in Arrow batches; ``fields`` is a schema such as ``"n long, ok boolean"``.
    """
    schema = StructType.fromDDL(fields)
    kinds = [(f.name, to_arrow_type(f.dataType)) for f in schema]

    def batch(texts: pa.Array) -> pa.Array:
        columns = list(zip(*rows(texts.to_pylist()))) or [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, kinds)], [n for n, _ in kinds])

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(batch, schema)
