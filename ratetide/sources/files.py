"""File operations for publishing output on any file system that Spark supports."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _build_brace_pattern(patterns: Sequence[str]) -> str:
    """Combine patterns as ``prefix{a,b}``, factoring out the common prefix up to a ``/`` or ``=``."""
    common_prefix = re.match(r"(.*[/=])?", posixpath.commonprefix(patterns))[0]
    return (
        common_prefix
        + "{"
        + ",".join(pattern.removeprefix(common_prefix) for pattern in patterns)
        + "}"
    )


def build_glob(paths: Sequence[str]) -> str:
    """Build a Hadoop glob that matches exactly ``paths``, which must be on the same file system."""
    names_by_parent = defaultdict(list)
    for path in paths:
        parent, _, name = re.sub(r"[][{},*?\\]", r"\\\g<0>", path).rpartition("/")
        names_by_parent[f"{parent}/"].append(name)
    return _build_brace_pattern(
        [
            parent + _build_brace_pattern(names)
            for parent, names in names_by_parent.items()
        ]
    )


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API for the file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._paths_of = self._hadoop.FileUtil.stat2Paths
        self._as_sequence = getattr(self._jvm, "scala.Predef").genericWrapArray
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(self._settings)
        self._published: list[str] = []
        self._is_local = self._system.getUri().getScheme() == "file"
        if self._is_local:
            # Without checksum sidecar files, a local rename replaces its target atomically.
            self._system = self._hadoop.FileSystem.getLocal(
                self._settings
            ).getRawFileSystem()

    def reaches(self, path: str) -> bool:
        """Return whether ``path`` is on this file system."""
        return (
            self._path(path).getFileSystem(self._settings).getUri()
            == self._system.getUri()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """List the sorted names in ``directory`` that start with ``prefix``; empty if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        # Fetch all paths as one string to avoid several JVM round trips per name.
        joined_paths = self._as_sequence(self._paths_of(statuses)).mkString("\0")
        base_names = (
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )
        return sorted(name for name in base_names if name.startswith(prefix))

    def size(self, path: str) -> int:
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, directory: str) -> None:
        if not self.exists(directory):
            self._system.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def publish(self, staging_path: str, target_path: str) -> None:
        """Atomically rename a staged directory to ``target_path``, failing if the target exists."""
        if self.exists(target_path):
            raise FileExistsError(target_path)
        try:
            self._rename(staging_path, target_path, "NONE")
        except (OSError, Py4JJavaError) as error:
            if self.exists(target_path):
                raise FileExistsError(target_path) from error
            raise
        self._published.append(target_path)

    def publish_version(self, staging_path: str, directory: str) -> None:
        """Publish ``staging_path`` as the next ``<directory>/version=<n>``."""
        latest_path = self.latest_version(directory)
        next_version = int(latest_path.rpartition("=")[2]) + 1 if latest_path else 0
        self.publish(staging_path, f"{directory}/version={next_version:06d}")

    def latest_version(self, directory: str) -> str | None:
        versions = self.names(directory, "version=")
        return f"{directory}/{versions[-1]}" if versions else None

    def replace_file(self, staging_path: str, target_path: str) -> None:
        """Atomically replace ``target_path``, so readers see either the old or the new file."""
        self._rename(staging_path, target_path, "OVERWRITE")

    def remove_own(self, directory: str) -> None:
        """Delete a directory published by this instance, or a path within one; reject any other path."""
        if not any(
            f"{directory}/".startswith(f"{published_dir}/")
            for published_dir in self._published
        ):
            raise PermissionError(f"{directory} was not written by this run")
        self._system.delete(self._path(directory), True)

    def _rename(self, staging_path: str, target_path: str, option: str) -> None:
        """Rename a path. Unlike ``FileSystem.rename``, never move it *into* an existing directory."""
        self.make_folder(target_path.rpartition("/")[0])
        source = self._path(staging_path)
        destination = self._path(target_path)
        if self._is_local:
            if not self._system.pathToFile(source).renameTo(
                self._system.pathToFile(destination)
            ):
                raise OSError(f"could not rename {staging_path} to {target_path}")
            return
        rename_enum = self._hadoop.Options.Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.valueOf(option)
        file_context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        file_context.rename(source, destination, options)

    @contextmanager
    def staging(self, parent_dir: str) -> Iterator[str]:
        """Yield a unique staging path under ``parent_dir``, hidden from readers and deleted on exit."""
        staging_dir = f"{parent_dir}/_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._system.delete(self._path(staging_dir), True)
