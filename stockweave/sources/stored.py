"""Named tables that jobs replace while others read them.

A table is a folder with one data folder per written copy and a short list of versions. A version is a small
file that names its data folder, and it appears in one step, when its copy is complete: readers see the old copy or
the new one, never a mixture, and a failed write leaves nothing to see. Every session that knows the folder can
open the table by its name. Old copies stay for those who are still reading them, or want to read the past.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stockweave.session import checkpoint_root


class StoredTable:
    """One named table under ``folder`` (default: ``tables`` in the shared checkpoint folder)."""

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        if not name.replace("_", "").isalnum():
            raise ValueError(f"not a table name: {name!r}")
        self.spark, self.name = spark, name
        self.folder = f"{folder or checkpoint_root(spark) + '/tables'}/{name}"
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """The numbers of all complete copies, oldest first."""
        versions = self._path(f"{self.folder}/versions")
        if not self._files.exists(versions):
            return []
        names = (status.getPath().getName() for status in self._files.listStatus(versions))
        return sorted(int(name) for name in names if name.isdigit())

    def read(self, version: int | None = None) -> DataFrame:
        """The latest copy, or an earlier one by its number."""
        known = self.versions()
        if not known or version not in (None, *known):
            raise LookupError(f"table {self.name} has no {'copy yet' if version is None else f'version {version}'}")
        named = self.spark.read.text(f"{self.folder}/versions/{known[-1] if version is None else version:020d}").first()[0]
        return self.spark.read.parquet(f"{self.folder}/data/{named}")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the new copy in full, then let readers see it. Returns the new copy.

        If several sessions replace the table at once, each copy gets a version of its own."""
        copy = uuid.uuid4().hex
        rows.write.parquet(f"{self.folder}/data/{copy}")
        draft = self._path(f"{self.folder}/drafts/{copy}")
        out = self._files.create(draft)
        out.write(bytearray(copy, "ascii"))
        out.close()
        self._files.mkdirs(self._path(f"{self.folder}/versions"))
        while True:
            version = self._path(f"{self.folder}/versions/{(self.versions() or [0])[-1] + 1:020d}")
            # A rename never replaces a file that another session has put there first.
            if not self._files.exists(version) and self._files.rename(draft, version):
                return self.spark.read.parquet(f"{self.folder}/data/{copy}")
            if not self._files.exists(version):
                raise OSError(f"can't add a version to table {self.name} in {self.folder}")
