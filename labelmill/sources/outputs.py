"""Publish output safely through a staging folder.

A job writes to a hidden folder next to its target and renames it into place once it is complete,
so a failed run leaves the previous output intact. Previous output is never deleted: it is moved
to a sibling backup folder, ``_replaced``, which Spark ignores and the owner can clean up.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone
from pathlib import PurePosixPath
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from labelmill.runtime import resolve_hadoop_path, to_java_path, temporary_folder
from labelmill.sources.paths import exists, split_host_and_path

OUTPUT_MARKER_FILE = "_LABELMILL"
BACKUP_NAME = "_replaced"


def require_outputs_exclude_inputs(outputs: Iterable[str], *inputs: DataFrame) -> None:
    """Raise ``ValueError`` if any output path is or contains an input file."""
    targets = {
        split_host_and_path(qualify_path(inputs[0].sparkSession, output)): output
        for output in outputs
    }
    for file in {unquote(file) for df in inputs for file in df.inputFiles()}:
        host, path = split_host_and_path(file)
        for candidate_path in (path, *map(str, PurePosixPath(path).parents)):
            if (host, candidate_path) in targets:
                raise ValueError(
                    f"The output {targets[host, candidate_path]} overlaps the input {file}"
                )


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if ``path`` contains anything other than a previous output or one of its partitions."""
    file_system, target = resolve_hadoop_path(spark, path)
    if not file_system.exists(target) or exists(spark, f"{path}/{OUTPUT_MARKER_FILE}"):
        return
    table_path, name = posixpath.split(qualify_path(spark, path))
    if "=" in name and exists(spark, f"{table_path}/{OUTPUT_MARKER_FILE}"):
        return
    if file_system.listStatusIterator(target).hasNext():
        raise ValueError(
            f"Will not replace {path}: it is not the output of an earlier run"
        )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and publish it to ``path`` if the block succeeds."""
    require_replaceable(spark, path)
    with staging_folder(spark, path) as staging_root:
        yield f"{staging_root}/new"
        publish(spark, f"{staging_root}/new", path)


def staging_folder(spark: SparkSession, path: str) -> AbstractContextManager[str]:
    """Provide a hidden temporary folder next to ``path``, so that renames stay on one file system."""
    return temporary_folder(
        spark, f"{posixpath.dirname(qualify_path(spark, path))}/.staging"
    )


def publish(spark: SparkSession, staged_path: str, path: str) -> None:
    """Add the output marker file to the fully written ``staged_path`` and rename the folder to ``path``."""
    file_system, target = resolve_hadoop_path(spark, path)
    target = file_system.makeQualified(target)
    file_system.create(
        to_java_path(spark, f"{staged_path}/{OUTPUT_MARKER_FILE}")
    ).close()
    if file_system.exists(target):
        require_replaceable(spark, path)
        version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        _rename_or_raise(
            file_system,
            target,
            to_java_path(
                spark,
                f"{target.getParent()}/{BACKUP_NAME}/{version}/{target.getName()}",
            ),
        )
    _rename_or_raise(file_system, to_java_path(spark, staged_path), target)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as Spark resolves it."""
    file_system, target = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(target).toString()


def _rename_or_raise(
    file_system: JavaObject, source: JavaObject, target: JavaObject
) -> None:
    if not file_system.exists(target.getParent()):
        file_system.mkdirs(target.getParent())
    if not file_system.rename(source, target):
        raise OSError(f"Cannot rename {source} to {target}")
