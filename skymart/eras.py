"""Comparison periods: the baseline years before the epidemic and the affected years during it."""

import datetime
from dataclasses import dataclass


@dataclass(frozen=True)
class Eras:
    """``baseline`` years with normal traffic and ``affected`` years with epidemic data, both in ascending order."""

    baseline: tuple[int, ...] = (2018, 2019)
    affected: tuple[int, ...] = (2020, 2021)

    @property
    def years(self) -> tuple[int, ...]:
        return self.baseline + self.affected

    @property
    def affected_days(self) -> tuple[datetime.date, datetime.date]:
        """The inclusive start and end dates of the affected years."""
        return datetime.date(self.affected[0], 1, 1), datetime.date(
            self.affected[-1], 12, 31
        )


ERAS = Eras()
