"""Build and validate output paths. Paths are strings, so that any Hadoop file system URI is supported."""

import posixpath
import re
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

from labelmill.runtime import resolve_hadoop_path

# The characters that Spark percent-encodes in the name of a partition folder.
_UNSAFE_IN_NAME = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
_HIDDEN_PREFIX = re.compile(r"^[._]")
_HOST_AND_PATH = re.compile(r"(?:[a-zA-Z][\w+.-]*:(?://([^/]*))?)?(.*)", re.DOTALL)


def _percent_encode(match: re.Match) -> str:
    return f"%{ord(match[0]):02X}"


def partition_path(root: str, column: str, value: str) -> str:
    """Return the partition folder that ``partitionBy(column)`` writes for ``value``."""
    return f"{root}/{column}={_UNSAFE_IN_NAME.sub(_percent_encode, value)}"


def split_path(folder: str, split: str, ending: str = ".csv") -> str:
    """Return ``<folder>/<split><ending>``, escaping the split name to prevent path traversal."""
    name = _UNSAFE_IN_NAME.sub(_percent_encode, split) + ending
    return f"{folder}/{_HIDDEN_PREFIX.sub(_percent_encode, name)}"


def sibling_path(path: str, ending: str) -> str:
    """Return ``path`` with its file extension replaced by ``ending``."""
    return posixpath.splitext(path.rstrip("/"))[0] + ending


def cleaned_csv_path(input_path: str, output_path: str | None = None) -> str:
    """Return ``output_path`` with a ``.csv`` extension, or by default the input's ``<stem>_clean<suffix>``."""
    if not output_path:
        return sibling_path(input_path, "_clean" + _suffix(input_path))
    if _suffix(output_path).lower() == ".csv":
        return output_path.rstrip("/")
    return sibling_path(output_path, ".csv")


def require_disjoint_paths(input_path: str, output_path: str) -> None:
    """Raise ``ValueError`` if the output equals, contains or is inside the input, to prevent data loss."""
    (input_host, source), (output_host, target) = split_host_and_path(
        input_path
    ), split_host_and_path(output_path)
    is_same_store = not input_host or not output_host or input_host == output_host
    is_nested = posixpath.commonpath([source, target]) in (source, target)
    if is_same_store and (is_nested or fnmatchcase(target, source)):
        raise ValueError(f"The output {output_path} overlaps the input {input_path}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, target = resolve_hadoop_path(spark, path)
    return file_system.exists(target)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    file_system, target = resolve_hadoop_path(spark, path)
    return (
        [entry.getPath().getName() for entry in file_system.listStatus(target)]
        if file_system.exists(target)
        else []
    )


def literally(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def split_host_and_path(path: str) -> tuple[str, str]:
    """Split a path or URI into its host (empty if absent) and absolute path."""
    host, local_path = _HOST_AND_PATH.fullmatch(path).groups("")
    return host, posixpath.abspath(local_path or "/")


def _suffix(path: str) -> str:
    return posixpath.splitext(path.rstrip("/"))[1]
