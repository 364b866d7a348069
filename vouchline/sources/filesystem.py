"""Path utilities built on the Hadoop FileSystem API, supporting local folders, HDFS and object stores."""

import re

from pyspark.sql import SparkSession

# Spark writes this marker last, after all output files are committed.
SUCCESS_MARKER = "_SUCCESS"
# Matches what Spark writes to an output folder: part files, partition folders, markers, staging folders and checksums.
_OUTPUT_ENTRIES_GLOB = "{part-*,*=*,_*,.*.crc}"


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def is_same_path(spark: SparkSession, path: str, other: str) -> bool:
    first, second = (
        fs.makeQualified(hadoop_path)
        for fs, hadoop_path in (resolve(spark, path), resolve(spark, other))
    )
    return first.equals(second)


def is_output_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether Spark finished writing the output in ``folder``."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything but Spark output, since an overwrite would delete it."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return
    _, output_glob = resolve(spark, f"{literal_path(path)}/{_OUTPUT_ENTRIES_GLOB}")
    if len(fs.listStatus(hadoop_path)) > len(fs.globStatus(output_glob) or ()):
        raise FileExistsError(
            f"{path} holds files that are not an earlier output; choose another path"
        )


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Map name to size in bytes for a file, or for each non-hidden entry of a folder. Empty if ``path`` is missing.

    Names are in natural sort order, so ``part-99999`` precedes ``part-100000``.
    """
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    sizes = {
        entry.getPath().getName(): entry.getLen()
        for entry in fs.listStatus(hadoop_path)
    }
    return {
        name: sizes[name]
        for name in sorted(sizes, key=_natural_sort_key)
        if not name.startswith(("_", "."))
    }


def _natural_sort_key(name: str) -> list[str | int]:
    return [
        int(token) if index % 2 else token
        for index, token in enumerate(re.split("([0-9]+)", name))
    ]
