"""Helpers for reading tables as streams and running checkpointed streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, monotonically_increasing_id

from claimsift.runtime import materialize
from claimsift.sources.files import JsonFolder, ListingSummary, summarize_files
from claimsift.sources.tables import (
    SCHEMAS,
    Schema,
    conform_to_schema,
    to_ddl,
    extract_partition_value,
    read_csv,
    read_table,
    table_path,
    write_table,
)
from claimsift.sources.text_pages import TextFiles

BatchHandler = Callable[[DataFrame, int], None]

_STAGING_MANIFEST = "_staged.json"
# By default Spark ignores new files modified more than a week before the latest file it has seen.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _with_partition_values(rows: DataFrame, folder: str, schema: Schema) -> DataFrame:
    """Fill columns missing from a file with the ``name=value`` partition values in its path."""
    partition_values = {
        name: extract_partition_value(name, "_metadata.file_path", folder).cast(dtype)
        for name, dtype in schema.items()
    }
    return rows.select(
        *(coalesce(name, value).alias(name) for name, value in partition_values.items())
    )


def read_folder_stream(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int
) -> DataFrame:
    """Stream existing and new Parquet files from a folder and its subfolders, using the given schema."""
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return _with_partition_values(
        reader.options(**_NO_FILE_AGE_LIMIT).parquet(folder, recursiveFileLookup=True),
        folder,
        schema,
    )


def _read_csv_stream(
    files: TextFiles, schema: Schema, staging_dir: str, files_per_batch: int
) -> DataFrame:
    spark = files.spark
    parsed_folder = JsonFolder(files.spark, f"{staging_dir}/parsed")
    # Write an empty batch so that the stream's source folder exists before any file arrives.
    add_batch(spark.createDataFrame([], to_ddl(schema)), parsed_folder.path, -1)

    def stage_batch(new_files: TextFiles, batch_id: int) -> None:
        add_batch(read_csv(new_files, schema), parsed_folder.path, batch_id)

    process_available_files(
        files, f"{staging_dir}/checkpoint", files_per_batch, stage_batch
    )
    staged_files_per_batch = math.ceil(
        parsed_folder.count("batch=*/*.parquet") / parsed_folder.count("batch=*")
    )
    return read_folder_stream(spark, parsed_folder.path, schema, staged_files_per_batch)


def _read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    listing: ListingSummary,
    files_per_batch: int,
) -> DataFrame:
    read_schema = dict(schema)
    if listing.files:
        static_df = spark.read.parquet(path, recursiveFileLookup=True)
        conform_to_schema(
            static_df,
            {
                name: schema[name]
                for name in schema
                if f"/{name}=" not in listing.example.lower()
            },
            path,
        )
        read_schema |= {
            name.lower(): dtype
            for name, dtype in static_df.dtypes
            if name.lower() in schema
        }
    return conform_to_schema(
        read_folder_stream(spark, path, read_schema, files_per_batch), schema, path
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, staging_dir: str, batches: int = 3
) -> DataFrame:
    """Stream a table from ``data_dir`` in about ``batches`` micro-batches.

    A Parquet folder is streamed in place, regardless of file count or partitioning. For a CSV folder, the available
    files are first parsed like any CSV table and staged as batches under ``staging_dir``. A single-file table cannot
    be appended to, so it is split into staged batches once; restarting the stream after that file has changed raises
    ``ValueError``.
    """
    if batches < 1:
        raise ValueError("There must be at least one batch")
    path = table_path(spark, data_dir, name)
    schema = SCHEMAS[name]
    staging_folder = JsonFolder(spark, staging_dir)
    listing = summarize_files(spark, path)
    if not staging_folder.has(_STAGING_MANIFEST):
        if not JsonFolder(spark, path).is_file():
            files_per_batch = max(math.ceil(listing.files / batches), 1)
            if path.endswith(".csv"):
                return _read_csv_stream(
                    TextFiles(spark, path, "*"), schema, staging_dir, files_per_batch
                )
            return _read_parquet_stream(spark, path, schema, listing, files_per_batch)
        rows = read_table(spark, path, schema)
        write_table(
            rows.withColumn("delivery", monotonically_increasing_id() % batches),
            staging_dir,
            ["delivery"],
        )
        staging_folder.add_json(_STAGING_MANIFEST, listing.fingerprint)
    if staging_folder.read_json(_STAGING_MANIFEST) != listing.fingerprint:
        raise ValueError(
            f"{path} has changed since the stream began; deliver new rows as further files in a folder"
        )
    reader = spark.readStream.option(
        "maxFilesPerTrigger",
        max(math.ceil(staging_folder.count("*/*.parquet") / batches), 1),
    )
    return reader.schema(to_ddl(schema)).parquet(staging_dir, recursiveFileLookup=True)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``. There is no watermark, so state never expires and no row is dropped as late.

    Streaming deduplication has no partial aggregation before its shuffle, so duplicates are first removed map-side.
    Otherwise, millions of copies of one row would all be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {**{key: batch[key] for key in keys}, "_row": np.arange(len(batch))}
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def process_available_batches(
    stream: DataFrame, checkpoint_dir: str, handler: BatchHandler
) -> None:
    """Call ``handler`` on every micro-batch available since the last checkpoint, then stop.

    After a failure Spark replays the unfinished batch with the same id, so ``handler`` must be idempotent. Each
    batch is materialized first so that stateful operators run exactly once, even if the handler reads it repeatedly.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: handler(materialize(batch), batch_id)
    )
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_available_files(
    files: TextFiles,
    checkpoint_dir: str,
    files_per_batch: int,
    handler: Callable[[TextFiles, int], None],
) -> None:
    """Run :func:`process_available_batches` on file paths only, so ``handler`` can split each file across tasks."""
    reader = files.spark.readStream.schema(_BINARY_FILE_SCHEMA).options(
        maxFilesPerTrigger=files_per_batch, **_NO_FILE_AGE_LIMIT
    )
    file_stream = reader.load(
        files.root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=files.pattern
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if uris := batch.toArrow()["file_path"].to_pylist():
            handler(replace(files, only=uris), batch_id)

    process_available_batches(
        file_stream.where("length > 0").select("_metadata.file_path"),
        checkpoint_dir,
        process_batch,
    )


def add_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Atomically write a batch as a new table partition, skipping it if the partition already exists."""
    if not JsonFolder(rows.sparkSession, table).has(f"batch={batch_id}"):
        write_table(rows, f"{table}/batch={batch_id}")
