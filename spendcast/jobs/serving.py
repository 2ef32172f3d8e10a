"""One named table with the current predictions of every series.

The table is partitioned by series. A new run is written to a folder of its
own, and then the catalog entry of its series is pointed there. Readers of
the name so see the old run or the new one, never both and never a part, and
no file is deleted. A stop between the two steps leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.joins import broadcast_if_small
from spendcast.sources.sinks import new_stamp

SERIES, RUN_TIME = "pred_table", "scored_at"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _newest_runs(log: DataFrame) -> DataFrame:
    return log.where(F.col(SERIES).isNotNull()).groupBy(SERIES).agg(F.max(RUN_TIME).alias(RUN_TIME)).where(F.col(RUN_TIME).isNotNull())


def publish_runs(
    spark: SparkSession, log_table: str, table: str, location: str, *, data_format: str = "parquet", key: str = "line_id"
) -> list[str]:
    """Show the newest run of every series of ``log_table`` under the name ``table``.

    A run is one (scored_at, pred_table). A series whose shown run is as new or
    newer stays as it is, so runs may be published again and in any order. The
    first call creates the table in ``data_format``, with its files under
    ``location``; later calls keep the table's format. Returns the series that
    changed. Rows without a series or a run time belong to no run.
    """
    log = spark.table(log_table)
    if not spark.catalog.tableExists(table):
        columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in log.schema.fields]
        spark.sql(
            f"CREATE TABLE {table} ({', '.join(columns)}) USING {data_format} "
            f"PARTITIONED BY ({SERIES}) LOCATION {_text(location.rstrip('/') + '/table')}"
        )
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Provider'").first()
    shown = {r[SERIES]: r[RUN_TIME] for r in _newest_runs(spark.table(table)).collect()}
    found = {r[SERIES]: r[RUN_TIME] for r in _newest_runs(log).collect()}
    changed = sorted(s for s, at in found.items() if s not in shown or at > shown[s])
    if not changed:
        return []
    wanted = spark.createDataFrame([(s, i) for i, s in enumerate(changed)], f"{SERIES} string, part int")
    newest = _newest_runs(log).join(F.broadcast(wanted), SERIES)
    runs = log.join(broadcast_if_small(newest), [SERIES, RUN_TIME]).drop(SERIES)
    folder = f"{location.rstrip('/')}/run-{new_stamp()}"
    # A large run is written by several tasks, small ones by one.
    ranged = runs.repartitionByRange("part", key)
    ranged.write.format(described["data_type"]).partitionBy("part").save(folder)
    for i, series in enumerate(changed):
        part = f"PARTITION ({SERIES} = {_text(series)})"
        place = f"LOCATION {_text(f'{folder}/part={i}')}"
        spark.sql(f"ALTER TABLE {table} {part} SET {place}" if series in shown else f"ALTER TABLE {table} ADD {part} {place}")
    return changed


def current_predictions(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """The published table, by name; exactly one whole run of every series."""
    return spark.table(table).select(*(columns or ["*"]))
