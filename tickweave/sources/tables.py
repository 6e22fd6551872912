"""Typed scans of the market tables.

Every table lives as ``<base_dir>/<name>.parquet``.  Reads select the
documented columns with their documented types, so later column pruning and
filter push-down reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRICE = "decimal(12,2)"

SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "trade_days": [("trade_date", "date")],
    "ratio_bands": [
        ("band_id", "int"),
        ("kind", "string"),
        ("min_value", "decimal(9,2)"),
        ("max_value", "decimal(9,2)"),
        ("coefficient", "decimal(6,2)"),
    ],
    "recipients": [("recipient", "string"), ("route", "string")],
    "listings": [("symbol", "string"), ("name", "string"), ("exchange", "string")],
    "watchlist": [
        ("symbol", "string"),
        ("name", "string"),
        ("note", "string"),
        ("held", "boolean"),
        ("last_price", PRICE),
        ("prev_close", PRICE),
        ("added_at", "timestamp_ntz"),
    ],
    "daily_bars": [
        ("symbol", "string"),
        ("trade_date", "date"),
        ("name", "string"),
        ("open", PRICE),
        ("high", PRICE),
        ("low", PRICE),
        ("close", PRICE),
        ("prev_close", PRICE),
    ],
    "minute_bars": [
        ("symbol", "string"),
        ("ts", "timestamp_ntz"),
        ("open", PRICE),
        ("close", PRICE),
        ("high", PRICE),
        ("low", PRICE),
        ("volume", "bigint"),
        ("turnover", "decimal(20,2)"),
        ("received_at", "timestamp_ntz"),
    ],
    "bar_payloads": [
        ("request_id", "bigint"),
        ("symbol", "string"),
        ("kind", "string"),
        ("requested_at", "timestamp_ntz"),
        ("body", "string"),
    ],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"



def table_ddl(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan with the declared schema: no footer sampling to infer it, and the
    columns keep their documented types."""
    return spark.read.schema(table_ddl(name)).parquet(table_path(base_dir, name))


class MarketData:
    """The raw tables of one data folder, read lazily and once per instance.

    Reusing the same DataFrame objects inside one plan lets Spark share scans
    and exchanges between branches of a query.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    @property
    def trade_days(self) -> DataFrame:
        return self.table("trade_days")

    @property
    def ratio_bands(self) -> DataFrame:
        return self.table("ratio_bands")

    @property
    def recipients(self) -> DataFrame:
        return self.table("recipients")

    @property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @property
    def watchlist(self) -> DataFrame:
        return self.table("watchlist")

    @property
    def daily_bars(self) -> DataFrame:
        return self.table("daily_bars")

    @property
    def minute_bars(self) -> DataFrame:
        return self.table("minute_bars")

    @property
    def bar_payloads(self) -> DataFrame:
        return self.table("bar_payloads")
