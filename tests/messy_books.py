"""Generate random books from small pools of edge-case values, so ties and boundary cases are common.

All data is synthetic, including the malformed feed bodies and unusual strings.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.builders import ENTITY_NUMBERS, BooksBuilder, to_stored_seconds

TODAY = date(2026, 6, 15)

# Dates on both sides of every report cutoff.
BOUNDARY_DATES = """2024-12-31 2025-01-01 2025-04-30 2025-05-01 2025-05-31 2025-06-14 2025-06-15 2025-06-30 2025-07-01
    2025-12-31 2026-01-01 2026-03-14 2026-03-15 2026-03-16 2026-03-17 2026-04-30 2026-05-01 2026-05-15 2026-05-16
    2026-05-31 2026-06-01 2026-06-15 2026-06-16 2026-08-02""".split()

AMOUNTS = (
    None,
    0,
    -0.005,
    0.005,
    -1.005,
    -2.5,
    2.5,
    -10,
    -10,
    -12.345,
    -99.9949,
    250.5,
    -1234.5678,
    3000,
    -4e9,
)
UNITS = (None, 0, 0.000001, 0.0000011, 0.0001, 3, -3, 10, 0.33333333, 125.5)
CURRENCIES = (
    "USD",
    "USD",
    "USD",
    "EUR",
    "EUR",
    "JPY",
    "SEK",
    "ARS",
    "ISK",
    "CHF",
    "ZAR",
    "usd",
    "",
    None,
)
ACCOUNT_NAMES = (
    "Checking",
    "Checking",
    "My SAVINGS",
    "Gold Card",
    "401k",
    "Épargne",
    "",
    None,
)
ACCOUNT_TYPES = (
    "CHECKING",
    "brokerageNormal",
    "CREDITCARD",
    "creditcard",
    "LIABILITY\n",
    "Loan",
    "ASSETS",
    None,
)
CATEGORY_NAMES = (
    "Food",
    "Food",
    "GROCERIES",
    "Car: Fuel",
    " Pets",
    "趣味",
    "😀",
    "Ａ",
    "",
    "Uncategorized",
    None,
)
ACTION_NAMES = ("Buy", "Sell", "Dividend Income", "Interest Income", "Add Shares")
PAYEE_NAMES = ("Shop", "Shop", "shop ", "Café", "(no payee)", "NULL", "", None)
NOTES = (
    None,
    None,
    "",
    " ",
    "NULL",
    'say "hi", then\r\nleave',
    "back\\slash\t",
    "\rreturn",
    "#1\n",
    '"',
    "\\N",
)
TRANSFER_REFS = (
    "",
    " ",
    "Checking",
    "\t My SAVINGS ",
    "my savings",
    "Checking\n",
    "401k",
    "9" * 30,
    "٣",
    "0" * 30 + "3",
)


def generate_messy_books(seed: int) -> BooksBuilder:
    return _MessyBooksGenerator(seed).books


class _MessyBooksGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.books = BooksBuilder()
        self._rates()
        self._feeds()
        for size in (700, 300, 120, 3, 0):
            self._book(size)
        self.books.book(home_currency=None, spot_quotes=None, has_tag_bridge=False)

    def _state(self) -> dict:
        return {"deletion_count": self.pick((0,) * 18 + (1, None))}

    def _flag(self) -> int | None:
        return self.pick((0,) * 10 + (1, None))

    def _link(self, ids: list[int]) -> int | None:
        return (
            self.pick(ids) if self.random.random() < 0.92 else self.pick((None, 10**9))
        )

    def _day(self) -> str:
        return self.pick(
            (
                self.pick(BOUNDARY_DATES),
                str(TODAY - timedelta(days=self.random.randrange(500))),
            )
        )

    def _rates(self) -> None:
        for currency, baseline_rate in (
            ("EUR", 1.1),
            ("JPY", 0.0067),
            ("SEK", 0.1),
            ("ISK", 0.007),
            ("CHF", 1.25),
        ):
            for day in self.random.sample(BOUNDARY_DATES[3:], self.pick((1, 4, 9))):
                self.books.rate(
                    currency,
                    day,
                    round(baseline_rate * self.pick((1, 1.05, 0.9731)), 6),
                )
        self.books.rate("USD", "2025-01-01", 0.9, to_ccy="EUR")

    def _feeds(self) -> None:
        serializers = {
            "csv": self._csv_body,
            "keyed.json": self._keyed_body,
            "chart.json": self._chart_body,
        }
        for _ in range(70):
            currency = self.pick(("EUR", "JPY", "SEK", "ARS", "ISK", "CHF"))
            days = self.random.choices(BOUNDARY_DATES, k=self.pick((0, 2, 5)))
            extension, serialize = self.pick([*serializers.items()])
            is_inverse_pair = extension == "chart.json" and self.random.random() < 0.5
            name = (
                f"USD-{currency}.{extension}"
                if is_inverse_pair
                else f"{currency}-USD.{extension}"
            )
            body = serialize(
                [(day, self.pick((0.5, 1.25, 3, 1e-3, 0, -1, None))) for day in days]
            )
            payload = self.pick((body,) * 12 + (None, "", body[:-1], body + " junk"))
            self.books.feed(
                self.pick((name,) * 9 + (name + "\n", name.lower())),
                payload,
                self.pick(BOUNDARY_DATES[-5:]),
            )
        self.books.rows["rate_feeds"] += self.books.rows["rate_feeds"][::5]

    def _csv_body(self, rates: list[tuple]) -> str:
        lines = ["2026-01-01,9", "2026-13-01,1"]
        for day, rate in rates:
            raw_rate = self.pick(
                (rate, rate, f"{rate} est", f"{rate},desk", f"{rate},", "NaN", "1e999")
            )
            lines.append(f"{day},{raw_rate}")
        return self.pick(("\n", "\r\n")).join(lines)

    def _keyed_body(self, rates: list[tuple]) -> str:
        rates_by_date = {
            day: {"USD": self.pick((rate, rate, "1.5")), "XXX": "-"}
            for day, rate in rates
        }
        return json.dumps({"rates": rates_by_date | {"2026-02-30": {"USD": 1}}})

    def _chart_body(self, rates: list[tuple]) -> str:
        timestamps = [
            978_307_200 + to_stored_seconds(day, self.pick((0, 22.9, 23)))
            for day, _ in rates
        ]
        closes = [rate for _, rate in rates] + self.pick(([], [2, 2]))
        series = {
            "timestamp": [*timestamps, None],
            "indicators": {"quote": [{"close": closes}]},
        }
        return json.dumps({"chart": {"result": self.pick(([series],) * 5 + ([],))}})

    def _book(self, size: int) -> None:
        books, pick = self.books, self.pick
        entity_numbers = dict(
            zip(
                ENTITY_NUMBERS,
                self.random.sample(range(1, 7), len(ENTITY_NUMBERS)),
                strict=True,
            )
        )
        if size == 120:
            del entity_numbers["scheduled"]
        books.book(entity_numbers, home_currency=pick(("USD", "EUR", "JPY", "", None)))
        for _ in range(8):
            rate = pick((1.1, 3.0, 0.0, -1.0, None, float("nan"), float("inf")))
            books.spot(
                pick(CURRENCIES),
                pick(CURRENCIES),
                pick(BOUNDARY_DATES[-6:]),
                rate,
                manual_rate=pick((None, 0.7)),
            )

        account_ids = [
            books.account(
                pick(ACCOUNT_NAMES),
                pick(CURRENCIES),
                account_type=pick(ACCOUNT_TYPES),
                closed=self._flag(),
                institution=pick(("Bank", "", None)),
                last_download_secs=pick(
                    (
                        None,
                        to_stored_seconds("1899-01-01"),
                        to_stored_seconds("2026-05-15"),
                        to_stored_seconds("2026-05-16", 0),
                    )
                ),
                **self._state(),
            )
            for _ in range(12)
        ]
        category_ids = self._categories()
        tag_ids = [
            books.tag(name, **self._state())
            for name in ("Summer VACATION", "work, shared", "", None)
        ]
        payee_ids = [
            books.payee(name, **self._state())
            for name in (*PAYEE_NAMES, *(f"Stall {n}" for n in range(28)))
        ]
        position_ids = self._positions(account_ids)

        for _ in range(size):
            kind = pick(
                ("cashflow",) * 7 + ("investment",) * 3 + ("scheduled", "other")
            )
            day, amount = self._day(), pick(AMOUNTS)
            fields = {
                "account_id": self._link(account_ids[:10]),
                "payee_id": self._link(pick((payee_ids, payee_ids[:8]))),
                "entered_secs": to_stored_seconds(day, pick((0, 12, 23.9997))),
                "posted_secs": pick((None, -1, 0)),
                "excluded": self._flag(),
                "note": pick(NOTES),
            }
            if kind == "investment":
                fields |= {
                    "position_id": self._link(position_ids),
                    "units": pick(UNITS),
                    "cost_basis": pick(AMOUNTS),
                }
                fields |= {
                    "action_code": pick(
                        (2, 3, 5, 6, 10, 10, 11, 17, 19, 21, 23, 99, None)
                    ),
                    "commission": 0.125,
                }
            for _ in range(pick((1,) * 4 + (2, 3))):
                txn_id = books.txn(
                    day,
                    amount,
                    kind,
                    reconcile_code=pick((0, 1, 2, 3, None)),
                    **fields,
                    **self._state(),
                )
                self._lines(
                    txn_id,
                    (
                        category_ids[-6:] + [None] * 3
                        if kind == "investment"
                        else category_ids
                    ),
                    tag_ids,
                )
        if size > 3:
            self._subscriptions(account_ids)

    def _categories(self) -> list[int]:
        first_id = len(self.books.rows["ledger_tags"]) + 1
        names = (*CATEGORY_NAMES, *CATEGORY_NAMES, *ACTION_NAMES)
        periods = (
            202506,
            202507,
            202512,
            202513,
            202600,
            202605,
            202605,
            202606,
            -202605,
            2**31 - 1,
            None,
        )
        return [
            self.books.category(
                name,
                parent_id=self.pick(
                    (None, self._link([*range(first_id, first_id + len(names) + 1)]))
                ),
                type_code=self.pick((1, 1, 1, 1, 1, 2, 2, 0, None)),
                budget_targets=[
                    {
                        "budget": self.pick(("Plan", None)),
                        "effective": self.pick(periods),
                        "amount": self.pick(AMOUNTS),
                    }
                    | self._state()
                    for _ in range(self.pick((0, 4)))
                ]
                or self.pick((None, [None])),
                **self._state(),
            )
            for name in names
        ]

    def _positions(self, account_ids: list[int]) -> list[int]:
        books, pick = self.books, self.pick
        security_ids = [
            books.security(
                pick(("Fund", "Notes", None)),
                pick(("ORB1", "ORB1", "orb1", None)),
                currency=pick(CURRENCIES),
                asset_class=pick(("Bonds", "Unknown", None)),
                **self._state(),
            )
            for _ in range(8)
        ]
        for _ in range(70):
            overrides = pick(({},) * 9 + ({"quote_secs": None},))
            price = pick((None, 0, 1.005, 33.33333333, 50, 50.5))
            books.quote(
                self._link(security_ids[:7]),
                pick(BOUNDARY_DATES),
                price,
                pick((0, 12)),
                **overrides,
                **self._state(),
            )

        def generate_lot() -> dict:
            acquired_secs = pick(
                (None, to_stored_seconds("1999-12-31"), to_stored_seconds("2026-07-01"))
            )
            return {
                "units": pick(UNITS),
                "cost_basis": pick(AMOUNTS[:-1]),
                "acquired_secs": acquired_secs,
            } | self._state()

        return [
            books.position(
                self._link(security_ids),
                [generate_lot() for _ in range(pick((0, 1, 1, 3)))],
                self._link(account_ids),
                **self._state(),
            )
            for _ in range(16)
        ]

    def _lines(
        self, txn_id: int, category_ids: list[int | None], tag_ids: list[int]
    ) -> None:
        pick = self.pick
        for _ in range(pick((0, 1, 1, 1, 1, 2, 3))):
            self.books.line(
                self._link([txn_id]),
                pick(AMOUNTS),
                self._link(category_ids),
                external_no=pick((None, 401, *range(40))),
                sequence_no=pick((None, 0, 0, 1)),
                transfer_ref=pick(
                    (None,) * 8 + (pick(TRANSFER_REFS), str(self.random.randrange(45)))
                ),
                tag_nos=pick(
                    (None, [], [], [self._link(tag_ids) for _ in range(pick((1, 3)))])
                ),
                note=pick(NOTES),
                **self._state(),
            )

    def _subscriptions(self, account_ids: list[int]) -> None:
        category_id = self.books.category("Subscriptions")
        for index in range(40):
            fields = {
                "payee_id": self.books.payee(f"Club {index}"),
                "account_id": self.pick(account_ids),
            }
            last_date = date.fromisoformat(
                self.pick(("2026-04-30", "2026-05-01", "2026-06-15"))
            )
            gap_days = self.pick((19, 20, 24, 25, 30, 35, 36, 40, 41))
            latest_charge = self.pick(
                ("10", "10.2", "10.2001", "11.5", "11.5001", "20", "20.0001")
            )
            prior_charges = [
                self.pick(("10",) * 6 + ("12.5", "12.5001"))
                for _ in range(self.pick((1, 2, 2, 5)))
            ]
            for lag, charge in enumerate((latest_charge, *prior_charges)):
                self.books.entry(
                    last_date - timedelta(days=gap_days * lag),
                    -Decimal(charge),
                    category_id,
                    **fields,
                )
