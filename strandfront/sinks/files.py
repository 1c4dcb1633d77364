"""Write files with exact names, which Spark's built-in writers do not support.

Large files are formatted and compressed in parallel as *sections*, which a single task then concatenates. The
output is the same regardless of size.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from strandfront.plans.arrays import key_boundaries
from strandfront.plans.limits import SECTION_BYTES
from strandfront.plans.tasks import spread
from strandfront.storage import qualify_path, get_task_filesystem

COMPRESSION_SUFFIXES = {None: "", "gzip": ".gz", "bz2": ".bz2", "zstd": ".zst"}

_COPY_CHUNK_BYTES = 1 << 24
_SECTION_KEY = ["path", "section"]


def safe_name(name: str) -> str:
    """Return SQL that converts a value to a single non-hidden path segment, percent-encoding unsafe characters."""
    encoded = f"replace(replace(url_encode(string({name})), '+', ' '), '*', '%2A')"
    return f"coalesce(nullif(regexp_replace(regexp_replace({encoded}, '^[.]', '%2E'), '^_', '%5F'), ''), '%')"


def file_path(*segments: str) -> str:
    """Return SQL for the ``path`` column, a relative path built from the ``segments`` expressions."""
    return f"concat_ws('/', {', '.join(map(safe_name, segments))}) AS path"


def section_expr(df: DataFrame, byte_offset: str) -> str:
    """Return SQL for the ``section`` column, given a row's approximate ``byte_offset`` in its file."""
    return f"({byte_offset}) div {SECTION_BYTES(df.sparkSession)} AS section"


def write_files(
    df: DataFrame, folder: str, order_by: Sequence[str | Column], **options
) -> None:
    """Write one file per ``path`` under ``folder``, concatenating ``text`` in ``order_by`` order with no separator.

    For potentially large files, include a ``section`` column that is non-decreasing in that order.
    """
    if "section" not in df.columns:
        df = df.withColumn("section", lit(0))
    write_sorted_files(
        spread(df, *_SECTION_KEY).sortWithinPartitions(*_SECTION_KEY, *order_by),
        folder,
        **options,
    )


def write_sorted_files(
    df: DataFrame, folder: str, compression: str | None = None, append: bool = False
) -> None:
    """Like ``write_files``, for rows that are already partitioned by section and sorted.

    Each file is committed by an atomic rename, so task retries are safe. With ``append``, the text is written after
    the content the file had before the first append, replacing anything added by previous appends.
    """
    root = qualify_path(df.sparkSession, folder)
    suffix = COMPRESSION_SUFFIXES[compression]
    write_id = uuid.uuid4().hex

    def get_section_path(target_path: str, section: int) -> str:
        parent, name = target_path.rsplit("/", 1)
        return f"{parent}/.section-{write_id}-{hashlib.sha1(name.encode()).hexdigest()}-{section}"

    def write_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = get_task_filesystem(root)
        written_sections = []
        for (path, section), chunks in groupby(
            _iter_section_chunks(batches), key=lambda chunk: chunk[:2]
        ):
            _write_file(
                filesystem,
                get_section_path(f"{base_path}/{path}", section),
                (chunk[2] for chunk in chunks),
                compression,
            )
            written_sections.append({"path": path, "section": section})
        yield from pa.Table.from_pylist(written_sections).to_batches()

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = get_task_filesystem(root)
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for path, sections in groupby(rows, key=lambda row: row["path"]):
            section_paths = [
                get_section_path(f"{base_path}/{path}", row["section"])
                for row in sections
            ]
            _concat_sections(
                filesystem, section_paths, f"{base_path}/{path}{suffix}", append
            )
        yield from ()

    sections_df = df.selectExpr(*_SECTION_KEY, "binary(text)").mapInArrow(
        write_sections, "path string, section long"
    )
    commit_df = (
        spread(sections_df, "path")
        .sortWithinPartitions(*_SECTION_KEY)
        .mapInArrow(commit_files, "path string")
    )
    commit_df.write.format("noop").mode("append").save()


def _iter_section_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, pa.Buffer]]:
    for batch in batches:
        starts = [0, *key_boundaries(pa.Table.from_batches([batch]), _SECTION_KEY)]
        grouped_text = pa.ListArray.from_arrays(
            [*starts, batch.num_rows], batch["text"].cast(pa.binary())
        )
        paths, sections = (
            batch[name].take(starts).to_pylist() for name in _SECTION_KEY
        )
        yield from zip(
            paths,
            sections,
            (text.as_buffer() for text in pc.binary_join(grouped_text, b"")),
        )


def _write_file(
    filesystem: fs.FileSystem,
    path: str,
    chunks: Iterable,
    compression: str | None = None,
) -> None:
    folder = path.rsplit("/", 1)[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.unfinished-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=compression) as stream:
        stream.writelines(chunks)
    filesystem.move(temp_path, path)


def _concat_sections(
    filesystem: fs.FileSystem, section_paths: list[str], path: str, append: bool
) -> None:
    """Concatenate this write's section files into ``path``, deleting them only after the file is committed."""
    section_infos = filesystem.get_file_info(section_paths)
    if not all(info.is_file for info in section_infos):
        if not filesystem.get_file_info(path).is_file:
            raise FileNotFoundError(
                f"a section of {path} is missing; all executors must share that folder"
            )
        return
    original_length = _get_original_length(filesystem, path) if append else 0
    if len(section_paths) == 1 and not original_length:
        filesystem.move(section_paths[0], path)
        return
    parts = [
        _read_newline_terminated(filesystem, path, original_length),
        *(_read_chunks(filesystem, info.path, info.size) for info in section_infos),
    ]
    _write_file(filesystem, path, chain.from_iterable(parts))
    for section_path in section_paths:
        filesystem.delete_file(section_path)


def _get_original_length(filesystem: fs.FileSystem, path: str) -> int:
    """Return the file's length before any appends. The first append records it in a sidecar file."""
    file_info, sidecar_info = filesystem.get_file_info(
        [path, "/.".join(path.rsplit("/", 1)) + ".earlier-bytes"]
    )
    if not sidecar_info.is_file:
        _write_file(filesystem, sidecar_info.path, [b"%d" % (file_info.size or 0)])
    with filesystem.open_input_file(sidecar_info.path) as stream:
        return int(stream.read())


def _read_newline_terminated(
    filesystem: fs.FileSystem, path: str, length: int
) -> Iterator[bytes]:
    chunk = b"\n"
    for chunk in _read_chunks(filesystem, path, length):
        yield chunk
    yield b"" if chunk.endswith(b"\n") else b"\n"


def _read_chunks(filesystem: fs.FileSystem, path: str, length: int) -> Iterator[bytes]:
    if length:
        with filesystem.open_input_file(path) as stream:
            for start in range(0, length, _COPY_CHUNK_BYTES):
                yield stream.read_at(min(_COPY_CHUNK_BYTES, length - start), start)
