"""Direct file I/O from Spark tasks, in a folder shared by all executors.

Each task attempt writes uniquely named files and returns their locations as rows. Spark commits the rows of only one
attempt, so files from failed or discarded speculative attempts are never listed or read.
"""

from collections.abc import Mapping
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs


def is_mounted(location: str) -> bool:
    """Return whether ``location`` is on a mounted file system, rather than in HDFS or an object store."""
    return urlsplit(location).scheme in ("", "file")


def create_output_stream(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file in ``folder`` and return its location and output stream."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    name = f"{uuid4().hex}{suffix}"
    return f"{folder}/{name}", filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if the file system is mounted."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def write_arrays(folder: str, arrays: Mapping[str, np.ndarray]) -> str:
    """Write named 1-D ``arrays`` to a single uncompressed Arrow file and return its location."""
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    batch = pa.record_batch(columns)
    location, stream = create_output_stream(folder, ".arrow")
    with stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)
    return location


def memory_map_arrays(location: str) -> dict[str, np.ndarray]:
    """Load a file's arrays. If it can be memory-mapped, loading is zero-copy and pages are read on demand."""
    batch = pa.ipc.open_file(open_file(location)).get_batch(0)
    return {
        name: column.values.to_numpy()
        for name, column in zip(batch.schema.names, batch.columns)
    }


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if is_mounted(location):
        return fs.LocalFileSystem(use_mmap=True), location.removeprefix(
            "file:"
        ).removeprefix("//")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
