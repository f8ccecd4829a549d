"""File utilities for any Hadoop-compatible file system available to the session."""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

Locations = str | Sequence[str]


def _open(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _open(spark, location)
    return fs.exists(path)


def find_first_existing(spark: SparkSession, locations: Locations) -> str:
    """Return the first candidate location that exists."""
    candidates = [locations] if isinstance(locations, str) else list(locations)
    for location in candidates:
        if exists(spark, location):
            return location
    raise FileNotFoundError(f"none of these locations exists: {', '.join(candidates)}")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, path = _open(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted file names in a directory, excluding empty files and Spark metadata files."""
    fs, path = _open(spark, folder)
    names = (
        status.getPath().getName() for status in fs.listStatus(path) if status.getLen()
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_splittable_file_sizes(spark: SparkSession, location: str) -> dict[str, int]:
    """Return the sizes of the uncompressed data files at a file or directory location, keyed by full path."""
    fs, path = _open(spark, location)
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.listStatus(path)
        if status.isFile()
        and not status.getPath().getName().startswith(("_", "."))
        and codecs.getCodec(status.getPath()) is None
    }


def detect_line_separator(spark: SparkSession, location: str) -> str:
    """Return the first line separator in a text file, defaulting to LF if the first megabyte has none."""
    fs, path = _open(spark, location)
    with closing(fs.open(path)) as stream:
        match = re.search(rb"\r\n?|\n", bytes(stream.readNBytes(1 << 20)))
    return match[0].decode() if match else "\n"


def create_temp_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory that is deleted when the application exits. Fails if it already exists."""
    fs, path = _open(spark, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


@contextmanager
def temporary_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create a directory with ``create_temp_dir`` and delete it when the ``with`` block exits."""
    create_temp_dir(spark, folder)
    try:
        yield folder
    finally:
        fs, path = _open(spark, folder)
        fs.delete(path, True)


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or directory. Fails if the destination already exists."""
    fs, path = _open(spark, location)
    new_path = _open(spark, new_location)[1]
    if fs.exists(new_path):
        raise FileExistsError(new_location)
    if not path.getParent().equals(new_path.getParent()):
        fs.mkdirs(new_path.getParent())
    if not fs.rename(path, new_path):
        raise OSError(f"could not rename {location} to {new_location}")


def concatenate_files(spark: SparkSession, parts: Sequence[str], location: str) -> None:
    """Stream the bytes of ``parts``, in order, into a new file. Fails if the file already exists."""
    fs, path = _open(spark, location)
    with closing(fs.create(path, False)) as target:
        for part in parts:
            part_fs, part_path = _open(spark, part)
            with closing(part_fs.open(part_path)) as source:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    source, target, 1 << 20
                )


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Write a small value to a new JSON file. Fails if the file already exists."""
    text = json.dumps(value, ensure_ascii=False, indent=2, default=str)
    fs, path = _open(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a JSON file written by ``write_json``."""
    fs, path = _open(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
