"""Image files: store the bytes of every image the catalog still lacks.

The manifest (paths still missing) is joined to the live image captures in
Spark; only the joined rows cross into Python, where each task writes its own
files.  A file is first written under a temporary name in its folder and then
renamed, so a retried task never leaves a half-written image, and one failing
file only marks its own status row.  ``root`` is a folder that every executor
can write: a URI of a file system that Arrow knows (``hdfs://``, ``s3a://``,
``gs://``, ``file:/``), or a plain path to a shared mount.
"""

from __future__ import annotations

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.operators.ordering import last_by

STATUS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("length", T.LongType()),
])

_ARROW_STATUS = pa.schema([("path", pa.string()), ("site", pa.string()), ("image_url", pa.string()),
                          ("status", pa.string()), ("length", pa.int64())])


def inside_root(path: str) -> bool:
    """A relative path without '..' segments (so it cannot leave the root folder)."""
    if not path or path.startswith("/") or path.startswith("\\") or ":" in path.split("/")[0]:
        return False
    return ".." not in path.replace("\\", "/").split("/")


def file_system(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``root`` and the folder's path there."""
    if re.match("file:|/", root) or not re.match("[A-Za-z][A-Za-z0-9+.-]*:", root):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", root)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root))


def _write_files(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = file_system(root)
        for batch in batches:
            out = {n: [] for n in _ARROW_STATUS.names}
            for row in batch.to_pylist():
                path, content = row["path"], row["content"]
                status, length = "not_captured", None
                if not inside_root(path or ""):
                    status = "refused"
                elif content is not None:
                    target = posixpath.join(folder, path)
                    try:
                        files.create_dir(posixpath.dirname(target), recursive=True)
                        tmp = f"{target}.{uuid.uuid4().hex}.part"
                        with files.open_output_stream(tmp) as fh:
                            fh.write(content)
                        files.move(tmp, target)
                        status, length = "written", len(content)
                    except OSError:
                        status = "failed"
                out["path"].append(path)
                out["site"].append(row["site"])
                out["image_url"].append(row["image_url"])
                out["status"].append(status)
                out["length"].append(length)
            yield pa.RecordBatch.from_pydict(out, schema=_ARROW_STATUS)
    return run


# The writer runs in Python workers; ship it by value with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def image_captures(live: DataFrame) -> DataFrame:
    """The newest live image capture per requested URL (status 200 with content)."""
    imgs = live.filter((F.col("status") == 200) & F.col("content").isNotNull()).select("url", "content", "seq")
    return last_by(imgs, ["url"], ["seq"]).select(F.col("url").alias("image_url"), "content")


def write_images(manifest: DataFrame, live: DataFrame, root: str) -> DataFrame:
    """Write each missing image at ``root/path``; one status row per manifest path.

    status: 'written' (length = bytes written), 'refused' (path outside the
    root), 'not_captured' (no live image capture) or 'failed' (I/O error).
    """
    rows = manifest.select("path", "site", "image_url").join(image_captures(live), "image_url", "left")
    return rows.select("path", "site", "image_url", "content").mapInArrow(_write_files(root), STATUS_SCHEMA)
