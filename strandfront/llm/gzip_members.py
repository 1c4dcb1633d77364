"""Multi-member gzip files, which standard tools read as one stream and tasks read one member at a time."""

import hashlib
import uuid
import zlib

from strandfront.storage import get_task_filesystem

_GZIP_WBITS = 31
_MAX_OPEN_FILES = 16


class MemberWriter:
    """Writes one multi-member gzip file under a fully qualified directory path.

    Data goes to a hidden temporary file that is renamed to its content hash once complete. This makes writes
    idempotent: a retried task publishes a single file and never a partial one.
    """

    def __init__(self, directory: str, suffix: str, compression_level: int = 1):
        self.filesystem, self.folder = get_task_filesystem(directory)
        self.suffix = suffix
        self.level = compression_level
        self.hidden = f"{self.folder}/.unfinished-{uuid.uuid4().hex}"
        self.filesystem.create_dir(self.folder)
        self.stream = self.filesystem.open_output_stream(
            self.hidden, compression=None, buffer_size=1 << 20
        )
        self.content, self.size = hashlib.sha1(), 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Append a gzip member and return its offset and length."""
        member = zlib.compress(data, self.level, _GZIP_WBITS)
        self.stream.write(member)
        self.content.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self) -> str:
        """Publish the file and return its name."""
        self.stream.close()
        file_name = self.content.hexdigest()[:24] + self.suffix
        self.filesystem.move(self.hidden, f"{self.folder}/{file_name}")
        return file_name


class MemberReader:
    """Reads byte ranges from files under a fully qualified directory path, with an LRU cache of open files."""

    def __init__(self, directory: str):
        self.filesystem, self.folder = get_task_filesystem(directory)
        self.files = {}

    def read(self, file_name: str, offset: int, length: int) -> bytes:
        """Read and decompress one member. Raises ``zlib.error`` if it is corrupt."""
        file = self.files.pop(file_name, None) or self.filesystem.open_input_file(
            f"{self.folder}/{file_name}"
        )
        self.files[file_name] = file
        if len(self.files) > _MAX_OPEN_FILES:
            self.files.pop(next(iter(self.files))).close()
        return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)

    def close(self) -> None:
        for file in self.files.values():
            file.close()
