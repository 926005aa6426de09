"""Numpy arrays in a folder that all executors share, memory-mapped by those that read them."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
from urllib.parse import urlparse

import numpy as np
from pyarrow import fs


class SharedArrays:
    """Named arrays under ``root``, a path or URI.

    On a mounted folder arrays are mapped where they lie. From other stores each
    worker process fetches an array once, to a temporary folder that goes with it.
    A task that runs twice replaces its own arrays by the same ones.
    """

    def __init__(self, root: str):
        self.root = root
        self._open: dict[str, np.ndarray] = {}
        self._fetched: tempfile.TemporaryDirectory | None = None

    def __reduce__(self):
        return SharedArrays, (self.root,)

    def _store(self) -> tuple[fs.FileSystem, str]:
        url = urlparse(self.root)
        if url.scheme in ("", "file"):
            return fs.LocalFileSystem(), url.path
        return fs.FileSystem.from_uri(self.root)

    def put(self, name: str, array: np.ndarray) -> None:
        store, folder = self._store()
        store.create_dir(folder, recursive=True)
        content = io.BytesIO()
        np.save(content, array)
        part = f"{folder}/.{name}-{uuid.uuid4().hex}"
        with store.open_output_stream(part) as out:
            out.write(content.getbuffer())
        store.move(part, f"{folder}/{name}.npy")

    def get(self, name: str) -> np.ndarray:
        if name not in self._open:
            store, folder = self._store()
            path = f"{folder}/{name}.npy"
            if not isinstance(store, fs.LocalFileSystem):
                self._fetched = self._fetched or tempfile.TemporaryDirectory()
                local = os.path.join(self._fetched.name, f"{name}.npy")
                fs.copy_files(path, local, source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
                path = local
            self._open[name] = np.load(path, mmap_mode="r")
        return self._open[name]
