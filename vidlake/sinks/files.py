"""File-system operations through Hadoop's FileSystem API.

Going through the JVM's file system layer makes renames and deletes work the
same for local paths and for cluster storage (HDFS, object stores).
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import SparkSession


class HadoopFs:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self.path(p)))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self.path(p))

    def list_files(self, p: str) -> list[str]:
        return [str(s.getPath().toString()) for s in self._fs.listStatus(self.path(p)) if s.isFile()]

    def list_names(self, p: str) -> set[str]:
        """Names of the files and folders in a folder."""
        return {str(s.getPath().getName()) for s in self._fs.listStatus(self.path(p))}

    def move(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst``, which must not exist."""
        self._rename(src, dst, "NONE")

    def replace(self, src: str, dst: str) -> None:
        """Rename ``src`` onto ``dst``, replacing it in one step where the file system can."""
        self._rename(src, dst, "OVERWRITE")

    def _rename(self, src: str, dst: str, option: str) -> None:
        jvm = self._jvm
        rename_opt = jvm.org.apache.hadoop.fs.Options.Rename
        opts = self._jvm_array(rename_opt, [getattr(rename_opt, option)])
        target = self.path(dst)
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), self._conf)
        fc.rename(self.path(src), target, opts)

    def _jvm_array(self, cls, values):
        arr = SparkContext._gateway.new_array(cls, len(values))
        for i, v in enumerate(values):
            arr[i] = v
        return arr

    def delete(self, p: str, recursive: bool = False) -> bool:
        return bool(self._fs.delete(self.path(p), recursive))

    def qualify(self, p: str) -> str:
        return str(self._fs.makeQualified(self.path(p)).toString())

    def write_text(self, p: str, text: str) -> None:
        out = self._fs.create(self.path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def write_bytes(self, p: str, data: bytes) -> None:
        out = self._fs.create(self.path(p), True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()
