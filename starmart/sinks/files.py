"""Texts written as plain files by the tasks that hold them."""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_files(files: DataFrame, name: str, text: str, folder: str) -> int:
    """Write column `text` of every row as a file under its `name`; returns how many.

    `folder` must be one that all executors share. A file appears under its name once it is
    whole, so a task that runs again only replaces a file by the same one.
    """
    uri = re.sub(r"^file:/+", "file:///", folder if ":" in folder else f"file://{folder}")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(uri)
        system.create_dir(base, recursive=True)
        for batch in batches:
            for file_name, body in zip(batch[name], batch[text]):
                draft = f"{base}/{file_name}.{uuid.uuid4().hex}.part"
                with system.open_output_stream(draft, compression=None) as out:
                    out.write(body.encode())
                system.move(draft, f"{base}/{file_name}")
            yield pd.DataFrame({"files": [len(batch)]})

    return files.select(name, text).mapInPandas(write, "files long").agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]


# The writer runs in Python workers; ship it by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
