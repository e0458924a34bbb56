"""The landing folder: what lies in it, and the trips of its monthly files.

Files lie at ``{service}/{year}/{service}_tripdata_{year}-{MM}.parquet`` below a root folder.
Their stored types differ from month to month, and some are no Parquet files at all. A listing
describes every object from its footer; files stored alike are then read in one scan.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.conform import stage_rows
from farebox.schemas import MANIFEST_SCHEMA, ServiceSpec
from farebox.sources import fs

_NAME = r"(?:^|/)([a-z]+)_tripdata_(\d{4})-(\d{2})\.parquet"

#: The listing, with each file's row count and the types of its columns as stored.
LISTING_SCHEMA = T.StructType([*MANIFEST_SCHEMA.fields, T.StructField("row_count", T.LongType()),
                               T.StructField("footer_types", T.ArrayType(T.StringType()))])

_LISTED = "uri string, object_path string, size_bytes long, written long"
_DESCRIBED = _LISTED + ", magic string, footer_columns array<string>, row_count long, footer_types array<string>"


def _describe(uri: str) -> tuple[str | None, list[str] | None, int | None, list[str] | None]:
    """First four bytes, column names, rows and column types of one object, as far as it can be read."""
    magic = None
    try:
        # Hadoop writes file:/x where Arrow wants file:///x.
        store, path = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", uri))
        with store.open_input_file(path) as file:
            magic = file.read(4).decode("latin-1") or None
            footer = pq.read_metadata(file)
            columns = footer.schema.to_arrow_schema()
            return magic, columns.names, footer.num_rows, [str(t) for t in columns.types]
    except (OSError, ValueError, pa.ArrowException):  # whatever is wrong with one object, the others are listed
        return magic, None, None, None


def _describe_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.list_(pa.string()), pa.int64(), pa.list_(pa.string())]
    names = [field.split()[0] for field in _DESCRIBED.split(", ")]
    for batch in batches:
        found = list(zip(*map(_describe, batch["uri"].to_pylist()))) or [()] * len(types)
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found, types)], names)


def list_landed(spark: SparkSession, root: str) -> DataFrame:
    """One row per object below ``root``, in the columns of ``LISTING_SCHEMA``.

    Paths are relative to ``root``; service, year and month come from the object's name, however
    it goes on after ``.parquet``. ``magic`` is NULL for an empty object, and the footer's columns,
    types and row count are NULL for one that cannot be read as Parquet. Tasks read the first bytes
    and the footers, each of some of the objects. ``landed_at`` is the UTC time of the last write.
    """
    # Opening an object takes long for its size: as many tasks as there are cores share them.
    objects = spark.createDataFrame(fs.list_objects(spark, root), _LISTED).repartition(spark.sparkContext.defaultParallelism)
    name = lambda part: F.regexp_extract("object_path", _NAME, part)
    landed = F.timestamp_add("MILLISECOND", F.col("written"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return (objects.mapInArrow(_describe_all, _DESCRIBED)
            .select("object_path", F.nullif(name(1), F.lit("")).alias("service"), name(2).try_cast("int").alias("file_year"),
                    name(3).try_cast("int").alias("file_month"), "size_bytes", landed.alias("landed_at"),
                    "magic", "footer_columns", "row_count", "footer_types"))


def staged_files(spark: SparkSession, root: str, listing: DataFrame, spec: ServiceSpec, months: list[tuple[int, int]]) -> DataFrame:
    """Staging rows of the monthly files of ``months``, each of which must be readable.

    Files with the same columns and types share one scan; their rows are conformed before they
    are united, so that a code stored as a double in one month and as a whole number in the next
    gives the same value and the same trip key.
    """
    paths = {f"{spec.name}/{y}/{spec.name}_tripdata_{y}-{m:02d}.parquet" for y, m in months}
    stored = defaultdict(list)
    for row in listing.where(F.col("object_path").isin(*paths)).select("object_path", "footer_columns", "footer_types").collect():
        stored[tuple(row["footer_columns"]), tuple(row["footer_types"])].append(f"{root.rstrip('/')}/{row['object_path']}")
    rows = None
    for files in stored.values():
        part = lambda n: F.regexp_extract("_metadata.file_path", _NAME, n).cast("int")
        found = spark.read.parquet(*sorted(files)).withColumns({"src_year": part(2), "src_month": part(3)})
        staged = stage_rows(found, spec)
        rows = staged if rows is None else rows.unionByName(staged, allowMissingColumns=True)
    return rows
