"""Catalog tables in shared storage: create, append, replace partitions, swap.

Tables are external Parquet tables whose files live under a folder the
caller names (normally from ``wagerlake.session.fresh_dir``). Partition
replacement uses a static ``INSERT OVERWRITE ... PARTITION`` so a day
that has no rows any more is cleared too, which a dynamic overwrite
would leave behind.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def _lit(v) -> str:
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return f"DATE'{v.isoformat()}'"
    if isinstance(v, (int, float)):
        return str(v)
    return "'" + str(v).replace("'", "\\'") + "'"


def _view(df: DataFrame) -> str:
    name = f"wl_rows_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    return name


def rebalanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Groups rows by their table partition before a write, so each partition gets
    few files; AQE still splits a partition that is much larger than the rest."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def create_table(df: DataFrame, name: str, path: str, partition_by: list[str] | None = None) -> None:
    """Writes ``df`` as a new external Parquet table ``name`` at ``path``."""
    w = rebalanced(df, partition_by).write.format("parquet").option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)


def create_empty_table(spark: SparkSession, like: DataFrame, name: str, path: str,
                       partition_by: list[str] | None = None) -> None:
    """Creates ``name`` with the schema of ``like`` and no rows, if it does not exist."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{part} LOCATION '{path}'")


def table_columns(spark: SparkSession, name: str) -> list[str]:
    return [f.name for f in spark.table(name).schema.fields]


def append(df: DataFrame, name: str) -> None:
    """Appends ``df`` to ``name``, matching columns by name."""
    spark = df.sparkSession
    df.select(*table_columns(spark, name)).write.insertInto(name)


def replace_partitions(df: DataFrame, name: str, static: dict, dynamic: list[str] | None = None) -> None:
    """Replaces every partition matching ``static`` with the rows of ``df``.

    ``static`` gives leading partition values, e.g. one business date; the
    remaining partition columns in ``dynamic`` come from the rows. Empty
    input clears the matching partitions.
    """
    spark = df.sparkSession
    dynamic = dynamic or []
    cols = [c for c in table_columns(spark, name) if c not in static and c not in dynamic]
    spec = ", ".join([f"{k} = {_lit(v)}" for k, v in static.items()] + dynamic)
    view = _view(rebalanced(df.select(*cols, *dynamic), dynamic))
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) "
                  f"SELECT {', '.join(f'`{c}`' for c in cols + dynamic)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def partitions(spark: SparkSession, name: str) -> list[dict[str, str]]:
    """Partition values of ``name`` from the catalog (metadata, not rows)."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        out.append(dict(kv.split("=", 1) for kv in row[0].split("/")))
    return out


def drop_partitions(spark: SparkSession, name: str, keep=lambda spec: True) -> list[dict]:
    """Drops the partitions for which ``keep(spec)`` is false; returns them."""
    dropped = []
    for spec in partitions(spark, name):
        if not keep(spec):
            clause = ", ".join(f"{k} = {_lit(v)}" for k, v in spec.items())
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({clause})")
            dropped.append(spec)
    return dropped


def clear_partitions(spark: SparkSession, name: str, static: dict, dynamic: list[str] | None = None) -> None:
    """Removes every partition matching ``static`` from ``name``, its rows as well as its catalog entry, so
    that rows written to it later stand alone."""
    replace_partitions(spark.createDataFrame([], spark.table(name).drop(*static).schema), name, static, dynamic)


def swap_in(df: DataFrame, name: str, path: str) -> None:
    """Replaces the contents of ``name`` with ``df``, which may read ``name`` itself.

    The new rows are written to a fresh folder first; the table then points
    at it, so readers never see a half-written table.
    """
    spark = df.sparkSession
    df.select(*table_columns(spark, name)).write.format("parquet").save(path)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to ``path`` and reads it back: a lineage cut in shared storage.

    Used before a job overwrites a table it reads, and between the steps of
    a sequential job so that each step starts from stored rows.
    """
    df.write.format("parquet").save(path)
    return df.sparkSession.read.parquet(path)


def overwrite_partitions(df: DataFrame, name: str, partition_cols: list[str]) -> None:
    """Replaces the partitions of ``name`` that ``df`` has rows for, and no others.

    ``df`` may read ``name``: the old files go when all new ones are written.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"  # insertInto takes it from the session only
    mode = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        rebalanced(df.select(*table_columns(spark, name)), partition_cols).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, mode)


def replace_scope(df: DataFrame, name: str, partition_cols: list[str], in_scope) -> None:
    """Makes the partitions for which ``in_scope(spec)`` holds equal to the rows of ``df``.

    ``df`` must not read ``name`` (stage it first). Partitions of the scope
    that ``df`` leaves empty are dropped; the others are overwritten with a
    dynamic partition overwrite, and partitions outside the scope are not
    touched.
    """
    spark = df.sparkSession
    present = {tuple(str(r[c]) for c in partition_cols)
               for r in df.select(*partition_cols).distinct().collect()}
    drop_partitions(spark, name, keep=lambda spec: not in_scope(spec)
                    or tuple(spec[c] for c in partition_cols) in present)
    overwrite_partitions(df, name, partition_cols)
