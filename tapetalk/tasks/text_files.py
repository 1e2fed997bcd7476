"""Write text files with exact file names, which Spark's built-in writers do not support."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs


def write_text_files(root_uri: str, batches: Iterable[pa.RecordBatch]) -> int:
    """Stream sorted (`file_path`, `line_text`) rows to files under `root_uri`.

    Each file is written to a hidden temporary path and renamed when complete, so task retries are
    safe. Return the number of files written.
    """
    filesystem, root = fs.FileSystem.from_uri(root_uri)
    file_count = 0
    for path, chunks in groupby(_iter_file_chunks(batches), key=lambda chunk: chunk[0]):
        parent_dir = f"{root}{path}".rsplit("/", 1)[0]
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        filesystem.create_dir(parent_dir)
        with filesystem.open_output_stream(temp_path, compression=None) as output:
            for _, text in chunks:
                output.write(text)
        filesystem.move(temp_path, f"{root}{path}")
        file_count += 1
    return file_count


def _iter_file_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield (path, bytes) for each run of consecutive rows in a batch with the same file path."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_path"])
        start = 0
        for path, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            lines = batch["line_text"][start:end].cast(pa.binary()).to_pylist()
            yield path, b"\n".join(lines) + b"\n"
            start = end
