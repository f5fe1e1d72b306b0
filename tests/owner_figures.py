"""Compute an owner's expected summary metrics from a snapshot using plain Python and exact decimals."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

from tests.snapshot_reading import SnapshotReader

START = date(2025, 6, 15)
TODAY = date(2026, 6, 15)


def seconds_to_date(seconds: float | None) -> date | None:
    return (
        None
        if seconds is None
        else date(2001, 1, 1) + timedelta(days=seconds // 86_400)
    )


def _to_decimal(value: float | None) -> Decimal | None:
    return None if value is None else Decimal(repr(value))


def _round_half_up(value: Decimal | None, places: int) -> Decimal | None:
    return (
        None
        if value is None
        else Decimal(value).quantize(Decimal(10) ** -places, ROUND_HALF_UP)
    )


def _total(values) -> Decimal | None:
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


class ExpectedOwnerMetrics:
    def __init__(self, file: SnapshotReader, cached_rates: list[dict]) -> None:
        self.file = file
        self.accounts = file.live("ZACCOUNT")
        properties = file.tables["ZDOCUMENTPROPERTY"]
        settings = [
            row["ZSTRINGVALUE"]
            for row in properties
            if row["ZNAME"] == "homeCurrencyCode"
        ]
        ccy_counts = Counter(
            row["ZCURRENCY"]
            for row in self.accounts.values()
            if row["ZCURRENCY"] is not None
        )
        self.base = next(
            filter(None, settings),
            min(ccy_counts, key=lambda ccy: (-ccy_counts[ccy], ccy), default=None),
        )
        self.series = defaultdict(list)
        for (day, from_ccy, to_ccy), rate in sorted(
            self._rate_table(cached_rates).items()
        ):
            if to_ccy == self.base:
                self.series[from_ccy].append((day, rate))

    def _rate_table(self, cached_rates: list[dict]) -> dict:
        direct = defaultdict(float)
        inverted = defaultdict(float)
        for quote in self.file.live("ZFOREXQUOTE").values():
            day, from_ccy, to_ccy = (
                seconds_to_date(quote["ZQUOTEDATE"]),
                quote["ZFROMCURRENCY"],
                quote["ZTOCURRENCY"],
            )
            rate = quote["ZEXCHANGERATE"] or quote["ZMANUALEXCHANGERATE"] or 0
            if rate > 0 and None not in (day, from_ccy, to_ccy):
                direct[day, from_ccy, to_ccy] = max(direct[day, from_ccy, to_ccy], rate)
                inverted[day, to_ccy, from_ccy] = max(
                    inverted[day, to_ccy, from_ccy], 1 / rate
                )
        cached = {
            (row["rate_date"], row["from_ccy"], row["to_ccy"]): row["rate"]
            for row in cached_rates
        }
        rates = direct | inverted | cached
        rates = {
            (day, to_ccy, from_ccy): 1 / rate
            for (day, from_ccy, to_ccy), rate in rates.items()
        } | rates
        cross_rates = {
            (day, from_ccy, self.base): rate / rates[day, self.base, "USD"]
            for (day, from_ccy, to_ccy), rate in rates.items()
            if to_ccy == "USD" and (day, self.base, "USD") in rates
        }
        return cross_rates | rates

    def convert(
        self, amount: Decimal | None, currency: str | None, day: date = date.max
    ) -> Decimal | None:
        series = (
            [(date.min, 1)]
            if currency == self.base is not None
            else self.series[currency]
        )
        if amount is None or not series:
            return None
        rate = next(
            (rate for rate_date, rate in reversed(series) if rate_date <= day),
            series[0][1],
        )
        with localcontext(prec=60):
            return _round_half_up(amount * _to_decimal(rate), 8)

    def holdings(self) -> list[tuple[int, Decimal | None]]:
        securities = self.file.live("ZSECURITY")
        holdings = []
        for position_id, position in self.file.live("ZPOSITION").items():
            account, security = self.accounts.get(position["ZACCOUNT"]), securities.get(
                position["ZSECURITY"]
            )
            lots = (
                lot
                for lot in self.file.live("ZLOT").values()
                if lot["ZPOSITION"] == position_id
            )
            units = _total(_to_decimal(lot["ZLATESTUNITS"]) for lot in lots) or 0
            if (
                account
                and security
                and account["ZCLOSED"] == 0
                and abs(units) > Decimal("0.000001")
            ):
                quotes = (
                    q
                    for q in self.file.live("ZSECURITYQUOTE").values()
                    if q["ZSECURITY"] == security["Z_PK"]
                )
                price_history = (
                    (seconds_to_date(quote["ZQUOTEDATE"]), quote["ZCLOSINGPRICE"])
                    for quote in quotes
                )
                _, price = max(
                    (quote for quote in price_history if None not in quote),
                    default=(None, None),
                )
                value = (
                    None
                    if price is None
                    else _round_half_up(units * _to_decimal(price), 2)
                )
                currency = (
                    account["ZCURRENCY"]
                    if security["ZCURRENCY"] is None
                    else security["ZCURRENCY"]
                )
                holdings.append(
                    (
                        position["ZACCOUNT"],
                        _round_half_up(self.convert(value, currency), 2),
                    )
                )
        return holdings

    def expense_categories(self) -> set[int]:
        """Return expense category IDs reachable from a root, excluding cycles and their descendants."""
        active_tags = self.file.live("ZTAG")
        categories = {
            pk: tag
            for pk, tag in active_tags.items()
            if self.file.entities.get(tag["Z_ENT"]) == "CategoryTag"
        }
        unresolved = set(categories)
        while resolved := {
            pk
            for pk in unresolved
            if categories[pk]["ZPARENTCATEGORY"] not in unresolved
        }:
            unresolved -= resolved
        return {pk for pk, tag in categories.items() if tag["ZTYPE"] == 1} - unresolved

    def headlines(self) -> tuple:
        posted = self.file.posted()
        holdings = self.holdings()
        balances = []
        txns_to_date = [
            txn
            for txn in posted.values()
            if seconds_to_date(txn["ZENTEREDDATE"]) <= TODAY
        ]
        for pk, account in self.accounts.items():
            cash = (
                _total(
                    _to_decimal(txn["ZAMOUNT"])
                    for txn in txns_to_date
                    if txn["ZACCOUNT"] == pk
                )
                or 0
            )
            if (
                account["ZCLOSED"] == 0
                and (cash := self.convert(cash, account["ZCURRENCY"])) is not None
            ):
                balances.append(
                    cash
                    + (
                        _total(
                            value for account_id, value in holdings if account_id == pk
                        )
                        or 0
                    )
                )

        spend_by_category = defaultdict(list)
        unconverted_count = 0
        expense_category_ids = self.expense_categories()
        for line in self.file.live("ZCASHFLOWTRANSACTIONENTRY").values():
            if txn := posted.get(line["ZPARENT"]):
                day = seconds_to_date(txn["ZENTEREDDATE"])
                currency = self.accounts[txn["ZACCOUNT"]]["ZCURRENCY"]
                amount = _round_half_up(
                    self.convert(_to_decimal(line["ZAMOUNT"]), currency, day), 2
                )
                unconverted_count += amount is None
                is_reportable = (
                    line["ZTRANSFER"] is None
                    and txn["ZEXCLUDEFROMREPORTS"] == 0
                    and START <= day <= TODAY
                )
                if (
                    is_reportable
                    and amount is not None
                    and line["ZCATEGORYTAG"] in expense_category_ids
                ):
                    spend_by_category[
                        self.file.category_path(line["ZCATEGORYTAG"])
                    ].append(-amount)

        balance_groups = (
            [total for total in balances if total > 0],
            [total for total in balances if total < 0],
            balances,
        )
        category_totals = [
            _round_half_up(sum(amounts), 0) for amounts in spend_by_category.values()
        ]
        metrics = (
            _round_half_up(_total(values), 0)
            for values in (
                *balance_groups,
                [value for _, value in holdings],
                category_totals,
            )
        )
        return self.file.store, self.base, *metrics, unconverted_count
