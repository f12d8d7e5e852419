"""Suppression list that prevents erased users from being written back to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedloom.operators.joins import lookup_join
from feedloom.sources.stored import KeyedTable


class ErasedUsers:
    """A suppression list of user IDs only, stored with a table and used to filter its new rows.

    The list never contains a null ``user_id``. Filtering is a no-op until the first erasure.
    """

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._ids = KeyedTable(
            spark, f"{table_path}/erased", "user_id bigint", ["user_id"]
        )

    def add(self, requests: DataFrame) -> None:
        """Add each ``user_id`` in the erasure requests, skipping those already listed."""
        new_ids = self.without(requests.select("user_id").dropna().distinct())
        if not new_ids.isEmpty():
            self._ids.upsert(new_ids)

    def without(self, df: DataFrame) -> DataFrame:
        """Filter out rows that belong to erased users."""
        if not self._ids.exists():
            return df
        return lookup_join(df, self._ids.read(), ["user_id"], "left_anti").select(
            *df.columns
        )

    def among(self, df: DataFrame) -> DataFrame:
        """Return only the rows that belong to erased users."""
        return lookup_join(df, self._ids.read(), ["user_id"], "left_semi")

    def marked(self, df: DataFrame) -> DataFrame:
        """Add a boolean ``erased`` column flagging rows that belong to erased users."""
        if not self._ids.exists():
            return df.withColumn("erased", lit(False))
        erased_ids = self._ids.read().withColumn("erased", lit(True))
        return lookup_join(df, erased_ids, ["user_id"], "left").fillna(
            {"erased": False}
        )
