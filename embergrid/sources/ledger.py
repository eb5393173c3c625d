"""Track which landed rows each load ingested, so that late-arriving rows are picked up by a later load.

Rows arrive in deliveries, such as one pull or one response, keyed by a `serial` number and an `arrival` time. A
delivery is pending until a load has ingested it at its current row count.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embergrid.runtime import broadcast_if_small
from embergrid.sources.stored_table import StoredTable

_DELIVERY_KEY = ["serial", "arrival"]


class Ledger:
    """Ingestion ledger at `path`. An entry takes effect once its load commits; until then a retry overwrites it.

    A delivery that has gained rows is reingested in full unless `track_rows` is set. Row-level tracking stores one
    hash per row and is intended for tables that must not double-count rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        serial_col: str,
        arrival_expr: str,
        track_rows: bool,
    ):
        def open_table(name: str, value_col: str) -> StoredTable:
            schema = f"serial bigint, arrival bigint, {value_col} bigint, load bigint"
            return StoredTable(spark, f"{path}/{name}", schema, "load", rebalance=False)

        self._serial = serial_col
        self._arrival = arrival_expr
        self._deliveries = open_table("deliveries", "row_count")
        self._rows = open_table("rows", "row_hash") if track_rows else None

    def pending(self, landed_df: DataFrame, load_id: int) -> DataFrame:
        """Return the deliveries not fully ingested before `load_id`, with their `row_count` and `has_grown` flag."""
        current = landed_df.groupBy(*self._delivery()).agg(
            F.count("*").alias("row_count")
        )
        ingested = (
            _read_prior_loads(self._deliveries, load_id)
            .groupBy(_DELIVERY_KEY)
            .agg(F.max("row_count").alias("taken"))
        )
        pending_df = current.join(ingested, _DELIVERY_KEY, "left").filter(
            "row_count > coalesce(taken, 0)"
        )
        return pending_df.selectExpr(
            *_DELIVERY_KEY, "row_count", "taken IS NOT NULL AS has_grown"
        )

    def take(
        self, landed_df: DataFrame, deliveries: DataFrame, load_id: int
    ) -> DataFrame:
        """Record the given `pending` deliveries under `load_id` and return the rows that load should apply."""
        [(delivery_count, min_serial, max_serial, grown_count)] = deliveries.selectExpr(
            "count(*)", "min(serial)", "max(serial)", "count_if(has_grown)"
        ).collect()
        # The range predicate lets the scan skip the row groups of earlier deliveries.
        in_range = landed_df.filter(F.col(self._serial).between(min_serial, max_serial))
        keyed = in_range.select(*self._delivery(), F.struct("*").alias("row"))
        rows = keyed.join(broadcast_if_small(deliveries, delivery_count), _DELIVERY_KEY)
        if self._rows:
            rows = rows.withColumn(
                "row_hash", F.xxhash64("row", *map(F.isnull, _fields(landed_df)))
            )
            if grown_count:
                ingested = _read_prior_loads(self._rows, load_id).filter(
                    F.col("serial").between(min_serial, max_serial)
                )
                rows = rows.filter("NOT has_grown").unionByName(
                    _subtract_ingested_rows(rows.filter("has_grown"), ingested)
                )
            self._rows.replace([str(load_id)], rows.withColumn("load", F.lit(load_id)))
        self._deliveries.replace(
            [str(load_id)], deliveries.withColumn("load", F.lit(load_id))
        )
        return rows.select("row.*")

    def _delivery(self) -> list[Column]:
        return [
            F.col(self._serial).alias("serial"),
            F.expr(self._arrival).alias("arrival"),
        ]


def _read_prior_loads(table: StoredTable, load_id: int) -> DataFrame:
    return table.read(map(str, range(load_id)))


def _fields(landed_df: DataFrame) -> list[Column]:
    return [F.col("row")[name] for name in landed_df.columns]


def _subtract_ingested_rows(rows: DataFrame, ingested: DataFrame) -> DataFrame:
    """Return the multiset difference of `rows` and `ingested`, matching on delivery key and row hash."""
    row_key = [*_DELIVERY_KEY, "row_hash"]
    numbered = rows.withColumn(
        "number", F.row_number().over(Window.partitionBy(row_key).orderBy("row_hash"))
    )
    with_counts = numbered.join(ingested.groupBy(row_key).count(), row_key, "left")
    return with_counts.filter("number > coalesce(count, 0)").select(rows.columns)
