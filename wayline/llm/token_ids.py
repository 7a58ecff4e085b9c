"""Shared utilities for the tokenization operators.

A text's token ids are stored as a single binary value of little-endian unsigned
32-bit integers, which a data loader can read directly: `numpy.frombuffer(value, "<u4")`.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from wayline.storage.files import Folder

ID_TYPE = np.dtype("<u4")


def read_vocabulary_file(spark: SparkSession, path: str) -> str:
    """Read a vocabulary file as text from a URI or a local path on the driver."""
    if ":/" not in path:
        return Path(path).read_text(encoding="utf-8")
    folder, _, filename = path.rpartition("/")
    return Folder(spark, folder).read_text(filename)
