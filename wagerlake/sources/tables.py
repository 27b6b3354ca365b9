"""Access to the operational tables kept as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagerlake.session import use_utc


class Tables:
    """Lazy, cached readers for ``<root>/<name>.parquet``.

    Reading is lazy: column pruning and filters reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._cache[name]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"
