"""Source tables for metric views that run on a data folder, without a materialized warehouse."""

import json
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from claimtally.metrics.definitions import UnknownNameError
from claimtally.plans.books import YEAR_END, Books, Feed
from claimtally.plans.definitions import standard_definitions
from claimtally.plans.transforms import TRANSFORMS, TransformInputs
from claimtally.sources.folders import Folder

# Silver columns that the gold tables need for filters and derived columns.
_GOLD_INPUTS = {
    "service_date",
    "billed_amount",
    "paid_amount",
    "denied_amount",
    "adjudication_status",
}


@dataclass(frozen=True)
class DerivedTables:
    """Derives standard tables from the source feeds on demand, with the same columns as the materialized tables."""

    books: Books
    as_of: date = YEAR_END
    needed: frozenset[str] | None = None

    def __call__(self, name: str) -> DataFrame:
        for feed in self.books.feeds:
            if name in (feed.bronze.name, feed.silver.name):
                return feed.raw if name == feed.bronze.name else self._current(feed)
        if not (table := standard_definitions().get(name)):
            raise UnknownNameError(f"there is no table {name}")
        return TRANSFORMS[name](
            TransformInputs(
                self.books.spark,
                table,
                {source: self(source) for source in table.reads},
                self.as_of,
            )
        )

    def needing(self, columns: frozenset[str] | None) -> Self:
        """Return a copy for callers that read only ``columns``. Other columns may be null.

        Selecting the latest version of each key compares whole rows, so Catalyst cannot prune unused columns itself.
        """
        return replace(self, needed=columns)

    def note(self) -> str:
        """Serialize the data folder path, as-of date and source sizes to JSON for :meth:`from_note`."""
        sizes = [
            Folder(self.books.spark, path).size()
            for path in self.books.raw_paths.values()
        ]
        return json.dumps(
            {
                "data_dir": self.books.data_dir,
                "as_of": self.as_of.isoformat(),
                "bytes": sizes,
            }
        )

    @classmethod
    def from_note(cls, spark: SparkSession, metadata: str) -> Self:
        settings = json.loads(metadata)
        return cls(
            Books(spark, settings["data_dir"]), date.fromisoformat(settings["as_of"])
        )

    def _current(self, feed: Feed) -> DataFrame:
        if self.needed is None:
            return feed.current()
        required_columns = (
            name for name in feed.silver.columns if name in self.needed | _GOLD_INPUTS
        )
        return feed.current(*required_columns).to(feed.typed.schema)
