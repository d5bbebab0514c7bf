"""Tables and binary files that the jobs keep in the cluster's shared folder."""

from __future__ import annotations

import uuid
from pathlib import Path
from typing import BinaryIO
from weakref import WeakKeyDictionary

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changecast.session import work_dir

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables stored by this process


def stored(frame: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table to the shared folder and read it back: later steps reuse it and survive lost executors."""
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path, compression=compression)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once nothing that is still to run reads them."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def numbered(documents: DataFrame) -> DataFrame:
    """Store documents as struct ``doc`` with a ``row`` number of their own.

    The numbers depend on how the input is dealt to tasks, so every step that matches rows must take them from here.
    """
    doc = F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("doc")
    return stored(documents.select(F.monotonically_increasing_id().alias("row"), doc), "numbered-documents", "zstd")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder for binary files, as an address that every executor can open."""
    folder = work_dir(spark, name)
    return folder if ":" in folder.split("/")[0] else Path(folder).absolute().as_uri()


def write_file(folder: str, suffix: str, data: list[bytes]) -> str:
    """Write one file under a name of its own and return its address.

    A task that runs again writes a second file; readers open only the files that the finished tasks list.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    name = uuid.uuid4().hex + suffix
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        for part in data:
            out.write(part)
    return f"{folder}/{name}"


def open_file(address: str) -> BinaryIO:
    system, path = fs.FileSystem.from_uri(address)
    return system.open_input_file(path)


def tokenizer_definition(folder: str, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file, read once by the driver and sent to the tasks."""
    return (Path(folder) / name).read_text(encoding="utf-8")
