"""Small files beside the tables, on whatever file system these are."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder that may be on any file system Spark can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self.path = path.rstrip("/")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def has(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def is_file(self) -> bool:
        return self.has() and self._files.getFileStatus(self._at("")).isFile()

    def names(self) -> list[str]:
        if not self.has():
            return []
        return sorted(s.getPath().getName() for s in self._files.listStatus(self._at("")) if not s.getPath().getName().startswith(("_", ".")))

    def read(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> bool:
        """Creates a file with its whole text at once; False if it is there already."""
        draft = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(draft), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return self.move(draft, name)

    def move(self, draft: str, name: str) -> bool:
        """Gives something written under another name its own, unless that is taken."""
        return not self.has(name) and self._files.rename(self._at(draft), self._at(name))

    def state(self) -> tuple[int, int, int]:
        """Time of the last change, number of files and their bytes; zeros if there is nothing."""
        if not self.has():
            return 0, 0, 0
        summary = self._files.getContentSummary(self._at(""))
        return self._files.getFileStatus(self._at("")).getModificationTime(), summary.getFileCount(), summary.getLength()
