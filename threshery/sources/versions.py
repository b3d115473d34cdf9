"""Atomic, versioned writes, so that an interrupted job never exposes partial output.

Spark's overwrite mode deletes the old output before writing the new one. Instead, each write goes
to a new numbered folder under the output path and is committed once Spark writes ``_SUCCESS``::

    current/v00000001-full       superseded
    current/v00000002-full       full snapshot
    current/v00000003-added      appended rows
    current/v00000004-changed    superseded
    current/v00000005-merged     compacted upserts since the full snapshot
    current/v00000006-changed    upserted rows

A job can therefore overwrite an output it reads from without affecting concurrent readers. Nothing
is deleted: ``list_superseded_folders`` returns the folders a retention job can remove. Concurrent
writers to the same output are not supported.
"""

import json
import logging
from collections.abc import Sequence
from typing import Literal, NamedTuple, get_args

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter, SparkSession

from threshery.runtime.files import exists, join_path, list_names, read_text, write_text

logger = logging.getLogger(__name__)

VersionKind = Literal["full", "added", "changed", "merged"]

SUCCESS_MARKER = "_SUCCESS"
WRITE_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_VERSION_PATTERN = "v[0-9]*-{full,added,changed,merged}"
# Caches the current folder names to avoid listing a long history. It is only an optimization.
_POINTER_FILE = "_current"


class _VersionHistory(NamedTuple):
    current: list[str]
    last_number: int


def publish(
    spark: SparkSession, writer: DataFrameWriter, path: str, kind: VersionKind = "full"
) -> str:
    """Save the writer's rows as the output's next version and return that version's folder."""
    current_versions, last_number = _read_history(spark, path)
    name = _format_version_name(last_number + 1, kind)
    writer.option(WRITE_MARKER_OPTION, True).save(join_path(path, name))
    if last_number:
        write_text(
            spark,
            join_path(path, _POINTER_FILE),
            json.dumps(_get_active_versions([*current_versions, name])),
        )
    logger.info("Wrote %s", join_path(path, name))
    return join_path(path, name)


def list_current_folders(spark: SparkSession, path: str) -> list[str]:
    """List the current version folders, oldest first. Empty until a write has been committed."""
    return [join_path(path, name) for name in _read_history(spark, path).current]


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders of superseded versions and aborted writes, excluding in-progress writes."""
    current_versions = _read_history(spark, path).current
    latest_version = max(current_versions, default="")
    names = list_names(spark, path, _VERSION_PATTERN)
    return [
        join_path(path, name)
        for name in names
        if name < latest_version and name not in current_versions
    ]


def resolve_read_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the current folders of a versioned output, or the path itself if it is unversioned."""
    current_versions, last_number = _read_history(spark, path)
    if last_number and not current_versions:
        raise FileNotFoundError(f"No write to {path} has finished")
    return [join_path(path, name) for name in current_versions] or [path]


def holds_changes(folder: str) -> bool:
    """Return whether a version folder contains upserts, which replace earlier rows by key."""
    return folder.endswith(("-changed", "-merged"))


def _read_history(spark: SparkSession, path: str) -> _VersionHistory:
    cached_versions = _read_pointer(spark, path)
    if cached_versions and exists(
        spark, join_path(path, cached_versions[-1], SUCCESS_MARKER)
    ):
        next_version_names = [
            _format_version_name(_parse_version_number(cached_versions[-1]) + 1, kind)
            for kind in get_args(VersionKind)
        ]
        if not any(exists(spark, join_path(path, name)) for name in next_version_names):
            return _VersionHistory(
                cached_versions, _parse_version_number(cached_versions[-1])
            )

    names = list_names(spark, path, _VERSION_PATTERN)
    committed_versions = []
    for name in reversed(names):
        if exists(spark, join_path(path, name, SUCCESS_MARKER)):
            committed_versions.insert(0, name)
            if name.endswith("full"):
                break
    return _VersionHistory(
        _get_active_versions(committed_versions),
        max(map(_parse_version_number, names), default=0),
    )


def _read_pointer(spark: SparkSession, path: str) -> list[str]:
    """Return the cached version names, or ``[]`` if the pointer is missing or partially written."""
    pointer_path = join_path(path, _POINTER_FILE)
    try:
        return (
            json.loads(read_text(spark, pointer_path))
            if exists(spark, pointer_path)
            else []
        )
    except (json.JSONDecodeError, Py4JJavaError):
        return []


def _get_active_versions(committed_versions: Sequence[str]) -> list[str]:
    active_versions: list[str] = []
    for name in committed_versions:
        if name.endswith("full"):
            active_versions = []
        elif name.endswith("merged"):
            active_versions = [
                version for version in active_versions if not holds_changes(version)
            ]
        active_versions.append(name)
    return active_versions


def _format_version_name(number: int, kind: VersionKind) -> str:
    return f"v{number:08d}-{kind}"


def _parse_version_number(name: str) -> int:
    return int(name[1:].partition("-")[0])
