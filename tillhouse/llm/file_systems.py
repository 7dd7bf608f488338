"""Access to cluster file systems from Python tasks."""

from string import punctuation
from urllib.parse import quote

from pyarrow.fs import FileSystem

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
ARROW_SCHEMES = {"s3a": "s3"}


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a URI or absolute local path to an Arrow file system and a path within it."""
    if location.startswith("/"):
        return FileSystem.from_uri(location)
    scheme, _, rest = quote(location, safe=punctuation).partition(":")
    return FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
