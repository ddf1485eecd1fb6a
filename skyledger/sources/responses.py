"""Read raw response files saved by collectors and convert them to the landed poll schema.

A ``.json`` file contains one document, and a ``.jsonl`` file contains one per non-blank line. Each document is
treated as a successful poll fetched at the file's modification time; no values are parsed from file names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from skyledger.functions.utc import hour_start
from skyledger.sources.files import Folder


def read_response_folder(
    reader: DataFrameReader | DataStreamReader, folder: Folder
) -> DataFrame:
    """Read the files under ``folder`` into the ``response_files`` schema, with a placeholder ``file_id`` of 0.

    Spark skips empty files, as well as files and directories whose names start with a dot or an underscore.
    """
    files = reader.text(
        folder.path,
        wholetext=True,
        pathGlobFilter="*.{json,jsonl}",
        recursiveFileLookup=True,
    )
    # Spark returns a URI. Escape "+" so it isn't decoded as a space, and normalize an empty host (":///" to ":/").
    uri = regexp_replace(
        replace("_metadata.file_path", lit("+"), lit("%2B")), "^([^/]*):///", "$1:/"
    )
    return files.select(
        lit(0).cast("long").alias("file_id"),
        substr(url_decode(uri), lit(len(folder.path) + 2)).alias("path"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("value").alias("content"),
    )


def saved_polls(files: DataFrame) -> DataFrame:
    """Return one poll per document, with an ``origin`` (path, file id, line) to break timestamp ties.

    ``poll_id`` is a hash of the timestamp and origin, so rereading a file produces duplicates with the same ids.
    """
    is_jsonl = col("path").endswith(".jsonl")
    is_json = col("path").endswith(".json")
    bodies = when(is_jsonl, split("content", "\n")).when(is_json, array("content"))
    documents = files.select(
        "path", "file_id", "modified_at", posexplode(bodies).alias("line", "body")
    )
    origin = struct("path", "file_id", (col("line") + 1).alias("line"))
    return documents.filter(is_json | col("body").rlike(r"\S")).select(
        xxhash64("modified_at", origin).alias("poll_id"),
        lit(None).cast("string").alias("requested_city"),
        hour_start("modified_at").alias("run_hour"),
        col("modified_at").alias("fetched_at"),
        lit(200).alias("http_status"),
        "body",
        origin.alias("origin"),
    )
