"""Direct file access from tasks, for cases that no Spark data source covers.

Access goes through Arrow's file systems, whose credentials are separate from Spark's. The location
must be a mount shared by all executors, or an ``hdfs://``, ``s3://`` or ``gs://`` URI.
"""

from pyarrow.fs import FileSystem, FileType, LocalFileSystem


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system for a URI and the path within that file system."""
    if location.startswith("file:"):
        return LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(location)


def resolve_shared_dir(dir_uri: str) -> tuple[FileSystem, str]:
    """Call :func:`resolve_file_system` on an existing directory; fail if this node can't see it."""
    file_system, path = resolve_file_system(dir_uri)
    if file_system.get_file_info(path).type != FileType.Directory:
        raise FileNotFoundError(f"{dir_uri} is not shared with this executor")
    return file_system, path
