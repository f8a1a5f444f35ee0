"""Date ranges for loading a source incrementally."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.dates import start_of_day


@dataclass(frozen=True)
class Period:
    """Dates from ``since`` (inclusive) to ``before`` (exclusive). Either end may be unbounded."""

    since: date | None = None
    before: date | None = None

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a range such as ``2025-01-01..2025-02-01``. Either date may be omitted."""
        since, before = (
            date.fromisoformat(day) if day else None for day in text.split("..")
        )
        return cls(since, before)

    def __repr__(self) -> str:
        return f"{self.since or ''}..{self.before or ''}"

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to rows with ``created_at`` in the range. Nulls count as earlier than any date."""
        created_at = F.col("created_at")
        if self.since is not None:
            df = df.filter(created_at >= start_of_day(self.since))
        if self.before is not None:
            df = df.filter(
                created_at.isNull() | (created_at < start_of_day(self.before))
            )
        return df
