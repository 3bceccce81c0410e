"""Streaming reads of the export folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from costlens.sources.storage_paths import is_file
from costlens.sources.tables import SCHEMAS, table_path


def read_export_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                       location: str | None = None) -> DataFrame:
    """A file stream of one export with its declared schema.

    ``location`` may be a folder receiving new files or a single file; a single
    file is streamed from its folder with a file-name filter, because the file
    source watches folders.
    """
    path = location or table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_file(spark, path):
        return reader.parquet(path)
    folder, file_name = os.path.split(path)
    return reader.option("pathGlobFilter", file_name).parquet(folder)
