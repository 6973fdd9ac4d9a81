"""Batched, append-only delivery of text records to an external bulk loader.

The loader picks up files from a folder. :class:`FolderLoaderSink` is a
Spark Python data source whose writer runs in every task: it cuts the task's
records into batches of at most ``batch_rows`` lines and stages each batch as
a file tagged with the write id, the partition id and a sequence number.
What a task staged is one folder, which the Spark driver's commit moves into the
loader's folder as a whole: one move a task, however many batches it holds. Only
the task attempts that Spark committed are moved, so a retried or speculative
task never publishes a batch twice. An aborted write removes what it staged.

This module runs on executors and imports nothing from the rest of the
package, so it can be shipped by value.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

# Executors may not have this package installed: ship this module's code
# with the tasks that use it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "vertexload_folder"


def _fs(root: str):
    import pyarrow.fs as pafs

    if root.startswith("file:"):
        root = root[len("file://"):] if root.startswith("file://") else root[len("file:"):]
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root


def _terminated(column, terminator: str):
    """Each record of an Arrow string column followed by the terminator,
    computed column-wise; a NULL record is an error."""
    import pyarrow.compute as pc

    if column.null_count:
        raise ValueError("a delivered record must not be NULL")
    if not (pa.types.is_string(column.type) or pa.types.is_large_string(column.type)):
        column = column.cast(pa.large_string())
    return pc.binary_join_element_wise(
        column, pa.scalar("", type=column.type), pa.scalar(terminator, type=column.type)
    )


def _text_bytes(lines):
    """The UTF-8 bytes of consecutive records of a string array: one slice of
    its data buffer, without a copy per record."""
    import numpy as np

    offsets = np.frombuffer(lines.buffers()[1], dtype=np.int64 if pa.types.is_large_string(lines.type) else np.int32)
    start, end = int(offsets[lines.offset]), int(offsets[lines.offset + len(lines)])
    return lines.buffers()[2].slice(start, end - start)


def partition_folder(write_id: str, partition_id: int) -> str:
    """Relative path of the published batches of one task."""
    return f"write_id={write_id}/partition_id={partition_id}"


@dataclass
class StagedBatches(WriterCommitMessage):
    """The folder that one task attempt staged and where it belongs; None if
    the task had no records."""

    staged: str | None = None
    published: str | None = None


class FolderBatchWriter(DataSourceArrowWriter):
    def __init__(self, options: dict, schema) -> None:
        self.root = options["path"].rstrip("/")
        self.write_id = options["write_id"]
        self.batch_rows = int(options.get("batch_rows", "10000"))
        self.column = options.get("column", "line")
        self.terminator = options.get("terminator", "\n")
        if self.batch_rows <= 0:
            raise ValueError("batch_rows must be positive")

    def write(self, iterator: Iterator) -> StagedBatches:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        pid = ctx.partitionId()
        fs, root = _fs(self.root)
        stage = f"{root}/_staging/write_id={self.write_id}/task-{ctx.taskAttemptId()}"
        fs.create_dir(stage, recursive=True)
        pending = None
        seq = 0

        def flush(lines, seq_no: int) -> None:
            with fs.open_output_stream(f"{stage}/batch-{seq_no:08d}.txt") as out:
                out.write(_text_bytes(lines))

        for batch in iterator:
            lines = _terminated(batch.column(self.column), self.terminator)
            pending = lines if pending is None else pa.concat_arrays([pending, lines])
            while len(pending) >= self.batch_rows:
                flush(pending.slice(0, self.batch_rows), seq)
                pending, seq = pending.slice(self.batch_rows), seq + 1
        if pending is not None and len(pending):
            flush(pending, seq)
            seq += 1
        return StagedBatches(stage, f"{root}/{partition_folder(self.write_id, pid)}") if seq else StagedBatches()

    def _drop_staging(self, fs, root: str) -> None:
        """Remove this write's staging folder, including files of task
        attempts that failed or lost to a speculative copy."""
        import pyarrow.fs as pafs

        stage = f"{root}/_staging/write_id={self.write_id}"
        if fs.get_file_info(stage).type != pafs.FileType.NotFound:
            fs.delete_dir(stage)

    def commit(self, messages: list) -> None:
        fs, root = _fs(self.root)
        fs.create_dir(f"{root}/write_id={self.write_id}", recursive=True)
        for m in messages:
            if m is not None and m.staged:
                fs.move(m.staged, m.published)
        self._drop_staging(fs, root)

    def abort(self, messages: list) -> None:
        fs, root = _fs(self.root)
        self._drop_staging(fs, root)


class FolderLoaderSink(DataSource):
    """Write-only data source: ``df.write.format("vertexload_folder")``.

    Options: ``path`` (the loader's folder), ``write_id``, ``batch_rows``
    (default 10000), ``column`` (default ``line``), ``terminator``
    (default LF). Append mode only.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "line string"

    def writer(self, schema, overwrite: bool) -> FolderBatchWriter:
        if overwrite:
            raise ValueError("delivery is append only")
        return FolderBatchWriter(self.options, schema)
