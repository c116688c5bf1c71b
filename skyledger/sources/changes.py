"""Read and apply the file-level changes between two deliveries, stored as Parquet.

``changed_files`` has one row per added, replaced or deleted file; the first directory in its path
is the feed name. The optional ``later_airport_lines`` holds the full updated airports CSV.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger import filesystem
from skyledger.operators.joins import skew_join, will_be_broadcast
from skyledger.schemas import CHANGED_FILES_SCHEMA, FILES_SCHEMA, LINES_SCHEMA
from skyledger.sources.delivery import (
    Delivery,
    repartition_for_parsing,
    open_delivery,
    read_packed,
)
from skyledger.workspace import materialize

_FILES_TABLE = "changed_files"
_AIRPORTS_TABLE = "later_airport_lines"


class ChangeSet(Delivery):
    """A delivery containing only the added and replaced files."""

    def has_files(self) -> bool:
        """Return whether the changed files table exists."""
        return filesystem.exists(self.spark, f"{self.root}/{_FILES_TABLE}.parquet")

    def has_airports(self) -> bool:
        """Return whether the change set includes an updated airports CSV."""
        return filesystem.exists(self.spark, f"{self.root}/{_AIRPORTS_TABLE}.parquet")

    def files(self, feed: str) -> DataFrame:
        return repartition_for_parsing(
            self._of_feed(feed).where("NOT is_deleted").select(*FILES_SCHEMA)
        )

    def lines(self, feed: str) -> DataFrame:
        if feed == "airports":
            return read_packed(self.spark, self.root, _AIRPORTS_TABLE, LINES_SCHEMA)
        return super().lines(feed)

    def with_withdrawn(self, df: DataFrame, feed: str) -> DataFrame:
        """Add a ``withdrawn`` flag marking rows whose ``file_path`` was replaced or deleted."""
        changed_paths = (
            self._of_feed(feed).selectExpr("file_path", "true AS withdrawn").distinct()
        )
        return skew_join(df, changed_paths, "file_path", "left").fillna(
            False, "withdrawn"
        )

    def untouched(self, df: DataFrame, feed: str, reused: bool = False) -> DataFrame:
        """Return the rows whose ``file_path`` was neither replaced nor deleted.

        With ``reused``, the result is materialized, but only if the anti join needs a shuffle.
        """
        # Materialize the paths, or the file contents inflate the size estimate and block a broadcast.
        changed_paths = materialize(self._of_feed(feed).select("file_path"))
        unchanged_df = skew_join(df, changed_paths, "file_path", "anti")
        return (
            materialize(unchanged_df)
            if reused and not will_be_broadcast(changed_paths)
            else unchanged_df
        )

    def _of_feed(self, feed: str) -> DataFrame:
        changed_files = read_packed(
            self.spark, self.root, _FILES_TABLE, CHANGED_FILES_SCHEMA
        )
        return changed_files.where(col("file_path").startswith(f"{feed}/"))


@dataclass(frozen=True)
class UpdatedDelivery(Delivery):
    """A full delivery with a change set applied."""

    earlier: Delivery
    changes: ChangeSet

    def files(self, feed: str) -> DataFrame:
        unchanged_df = self.changes.untouched(self.earlier.files(feed), feed)
        return unchanged_df.unionByName(self.changes.files(feed))

    def lines(self, feed: str) -> DataFrame:
        if feed == "airports":
            return (
                self.changes if self.changes.has_airports() else self.earlier
            ).lines(feed)
        unchanged_df = self.changes.untouched(self.earlier.lines(feed), feed)
        return unchanged_df.unionByName(self.changes.lines(feed))


def open_latest_delivery(spark: SparkSession, root: str) -> Delivery:
    """Open the delivery under ``root`` and apply the change set stored with it, if any."""
    delivery = open_delivery(spark, root)
    changes = ChangeSet(spark, root)
    return (
        UpdatedDelivery(spark, root, delivery, changes)
        if changes.has_files()
        else delivery
    )
