"""Named access to the Parquet tables of one warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "billing_accounts", "product_instances", "deactivations", "bill_documents",
    "bill_charges", "call_sessions", "web_hits", "campaign_contacts",
    "propensity_scores", "offer_rules", "price_grid", "order_items", "payments",
    "sim_records", "security_records", "code_lists",
)


class Tables:
    """Lazily reads ``<root>/<name>.parquet``; each table is read once per instance.

    Reads are plain ``spark.read.parquet`` so filters and column selections of
    later steps reach the scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)
