"""What a session needs before the corpus operators run on it."""

from __future__ import annotations

import functools
import os
import shutil
import tempfile
from pathlib import Path

import postlens


@functools.cache
def _archive() -> str:
    package = Path(postlens.__file__).parent
    folder = os.path.realpath(tempfile.mkdtemp(prefix="postlens-package-"))
    return shutil.make_archive(os.path.join(folder, "postlens_package"), "zip", package.parent, package.name)


@functools.cache
def _ship(context) -> None:
    context.addPyFile(_archive())
    if context.master.startswith("local[") and not context.getCheckpointDir():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="postlens-checkpoints-"))


def ship_package(spark) -> None:
    """Make ``postlens`` importable in the session's Python workers; does nothing after the first call.

    A local session without ``spark.checkpoint.dir`` gets a temporary folder for
    checkpoints; on a cluster the setting must name a shared one.
    """
    _ship(spark.sparkContext)
