"""Read and write NumPy arrays as ``.npy`` files on storage shared by all executors.

Tasks write to unique file names and record them in a table that Spark commits. Files from failed or
duplicate task attempts never appear in a committed table, so they are never read.
"""

import re

import numpy as np
import pyarrow.fs


def save_array(uri: str, array: np.ndarray) -> None:
    """Write an array to ``uri``, creating the parent directory if needed."""
    file_system, path = _resolve_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(path) as stream:
        np.lib.format.write_array_header_1_0(
            stream, np.lib.format.header_data_from_array_1_0(array)
        )
        stream.write(array.tobytes("A"))


def load_array(uri: str) -> np.ndarray:
    """Load a read-only array, memory-mapped on a mounted file system and downloaded otherwise."""
    file_system, path = _resolve_uri(uri)
    with file_system.open_input_file(path) as file:
        np.lib.format.read_magic(file)
        shape, fortran_order, dtype = np.lib.format.read_array_header_1_0(file)
        values = np.frombuffer(file.read_buffer(), dtype)
    return values.reshape(shape, order="F" if fortran_order else "C")


def _resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:") or "://" not in uri:
        return pyarrow.fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", uri)
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
