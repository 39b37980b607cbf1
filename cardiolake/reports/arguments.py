"""Argument parsing and validation for the reporting service, for single requests and request logs."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardiolake.schema import HIGH_RISK, LOW_RISK

# Maps each value of the risk argument to the label it filters on.
RISK_ARGUMENTS = {"alto": HIGH_RISK, "bajo": LOW_RISK}

_POSITIVE_INTEGER = r" *\+?0*([1-9][0-9]*) *"


@dataclass(frozen=True)
class Endpoint:
    """A report endpoint that returns a limited number of documents."""

    path: str
    default_limit: int
    max_limit: int

    def limit(self, raw_limit: int | str | None) -> int:
        """The limit that applies to one call. Anything but a positive integer is refused."""
        if raw_limit is None:
            return self.default_limit
        match = re.fullmatch(_POSITIVE_INTEGER, str(raw_limit))
        if not match:
            raise ValueError(f"the limit must be a positive integer, not {raw_limit!r}")
        return min(int(match[1]), self.max_limit)

    def logged_limit(self, raw_limit: Column) -> Column:
        """Apply the rules of ``limit`` to a column of raw arguments, returning null for invalid values."""
        # Values that overflow a 32-bit integer cast to null, which ``least`` skips, so they resolve to ``max_limit``.
        capped_limit = F.least(raw_limit.try_cast("int"), F.lit(self.max_limit))
        return F.when(raw_limit.isNull(), self.default_limit).when(
            raw_limit.rlike(rf"\A{_POSITIVE_INTEGER}\z"), capped_limit
        )


# Each endpoint's path, default limit and maximum limit.
PATIENTS = Endpoint("/patients", 100, 500)
PREDICTIONS = Endpoint("/predictions", 200, 1000)
RISK_SUMMARY = Endpoint("/risk-summary", 20, 100)
STATS_PATH = "/stats"
