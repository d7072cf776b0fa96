"""The report filter and the predicates it produces.

A report request names the partner keys of one company (mandatory: there is
no way to build a scan without them), a half-open date period or a month of
any year, optional service and order-type equality, and the order statuses the
dashboard leaves out.  Periods are always emitted as ranges on the raw date
column so the parquet reader can skip row groups (``year(d) = y`` cannot be
pushed down).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: dt.date | dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal (constant-folded, so filters on it push down)."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def in_period(col: Column, start, end) -> Column:
    """``start <= col < end`` on a timestamp column; either bound may be None."""
    preds = []
    if start is not None:
        preds.append(col >= ts_literal(start))
    if end is not None:
        preds.append(col < ts_literal(end))
    if not preds:
        return F.lit(True)
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def year_period(year: int, month: int | None = None, first: dt.date | None = None, last: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """[start, end) of a year or one of its months, narrowed to the days from ``first`` to ``last``, both included.

    Days outside the year don't widen it; where nothing is left, the end doesn't lie after the start."""
    if month is not None and not 1 <= int(month) <= 12:
        raise ValueError(f"month must be 1..12, got {month}")
    start = dt.date(year, month or 1, 1)
    end = dt.date(year + 1, 1, 1) if month in (None, 12) else dt.date(year, month + 1, 1)
    if first is not None:
        start = max(start, first)
    if last is not None:
        end = min(end, last + dt.timedelta(days=1))
    return start, end


def status_kept(status: Column, excluded: tuple[str, ...]) -> Column:
    """The dashboard's exclusion rule: kept when status is null or not excluded."""
    if not excluded:
        return F.lit(True)
    return status.isNull() | ~status.isin(list(excluded))


def status_kept_old_rule(status: Column, excluded: tuple[str, ...]) -> Column:
    """The earlier exclusion rule, which loses rows whose status is null."""
    if not excluded:
        return status.isNotNull()
    return status.isNotNull() & ~status.isin(list(excluded))


@dataclass(frozen=True)
class OrderFilter:
    """One company's report request.

    ``client_keys`` are the PartnerName values the company owns (exact match, each counted once).
    ``date_from`` is inclusive and ``date_to`` exclusive.  ``month_any_year``
    restricts to one calendar month of every year.
    """

    client_keys: tuple[str, ...]
    date_from: dt.date | dt.datetime | None = None
    date_to: dt.date | dt.datetime | None = None
    month_any_year: int | None = None
    service: str | None = None
    order_type: str | None = None
    excluded: tuple[str, ...] = field(default=())

    def __post_init__(self):
        keys = tuple(dict.fromkeys(k for k in self.client_keys if k is not None and k != ""))
        if not keys:
            raise ValueError("a report needs at least one partner key")
        object.__setattr__(self, "client_keys", keys)
        object.__setattr__(self, "excluded", tuple(self.excluded))
        if self.month_any_year is not None and not 1 <= int(self.month_any_year) <= 12:
            raise ValueError(f"month must be 1..12, got {self.month_any_year}")

    @classmethod
    def for_year(cls, client_keys, year: int, month: int | None = None, first: dt.date | None = None, last: dt.date | None = None,
                 **kwargs) -> OrderFilter:
        """Year ``year`` or its month ``month``, narrowed to the days from ``first`` to ``last`` if given."""
        return cls(tuple(client_keys), *year_period(year, month, first, last), **kwargs)

    def adapt_to(self, unavailable: set[str]) -> OrderFilter:
        """The request as it can be applied to a table lacking some fields: a
        service or order-type filter on a missing column is ignored (not
        "match nothing"), and without a status column nothing is excluded."""
        changes = {}
        if "o_service" in unavailable:
            changes["service"] = None
        if "o_orderType" in unavailable:
            changes["order_type"] = None
        if "o_statusName" in unavailable:
            changes["excluded"] = ()
        return replace(self, **changes) if changes else self

    def with_period(self, start, end) -> OrderFilter:
        return replace(self, date_from=start, date_to=end)

    def without_month(self) -> OrderFilter:
        """The same request widened to whole calendar years."""
        start = dt.date(self.date_from.year, 1, 1) if self.date_from else None
        end = None
        if self.date_to is not None:
            last = self.date_to - dt.timedelta(microseconds=1) if isinstance(self.date_to, dt.datetime) \
                else self.date_to - dt.timedelta(days=1)
            end = dt.date(last.year + 1, 1, 1)
        return replace(self, date_from=start, date_to=end, month_any_year=None)

    # -- predicates ------------------------------------------------------
    def tenant(self, partner: str = "PartnerName") -> Column:
        return F.col(partner).isin(list(self.client_keys))

    def period(self, date_col: str = "OrderDate") -> Column:
        pred = in_period(F.col(date_col), self.date_from, self.date_to)
        if self.month_any_year is not None:
            pred = pred & (F.month(F.col(date_col)) == int(self.month_any_year))
        return pred

    def attributes(self, service: str = "ServiceLevelName", order_type: str = "OrderTypeName") -> Column:
        pred = F.lit(True)
        if self.service is not None:
            pred = pred & (F.col(service) == F.lit(self.service))
        if self.order_type is not None:
            pred = pred & (F.col(order_type) == F.lit(self.order_type))
        return pred

    def kept(self, status: str = "OrderStatusName") -> Column:
        return status_kept(F.col(status), self.excluded)

    def scope(self, date_col: str = "OrderDate", with_exclusion: bool = True) -> Column:
        """Tenant, period and attribute filters, plus the exclusion when asked."""
        pred = self.tenant() & self.period(date_col) & self.attributes()
        if with_exclusion:
            pred = pred & self.kept()
        return pred

    def scope_without_period(self, with_exclusion: bool = True) -> Column:
        pred = self.tenant() & self.attributes()
        if with_exclusion:
            pred = pred & self.kept()
        return pred
