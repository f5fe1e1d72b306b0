"""Tests for feed parsing, series selection and building the rate table. The malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest

from daybook import Params
from daybook.plans import rates, views
from tests.builders import parse_utc_datetime
from tests.comparing import assert_same_rows, index_by_key

FRESH, STALE = "2026-05-16", "2026-05-15"


def _rates_json(day, rate=1.5):
    return json.dumps({"rates": {day: {"USD": rate}}})


def _chart_json(closes: dict[str, float | None]):
    timestamps = [int(parse_utc_datetime(time).timestamp()) for time in closes]
    return json.dumps(
        {
            "chart": {
                "result": [
                    {
                        "timestamp": timestamps,
                        "indicators": {"quote": [{"close": [*closes.values()]}]},
                    }
                ]
            }
        }
    )


def test_reads_csv_rates_from_feed_directory(spark, tmp_path):
    lines = [
        "2026-01-01,9,always skipped",
        "2026-01-02,1.5",
        "2026-01-02,1.25,",
        "2026-01-02,7 est",
        '"2026-01-03","2e-1","desk, ""north""",spare',
        "2026-01-04,1.5d",
        "2026-02-30,1",
        "2026-01-06,-1",
    ]
    (tmp_path / "EUR-USD.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "EUR-USD.csv.tmp").write_text("date,rate\n2026-01-09,1")
    rows = rates.rates_from_csv(spark, "", feed_dir=str(tmp_path)).collect()
    assert index_by_key(rows, "rate_date", "from_ccy", "rate", "source") == {
        date(2026, 1, 2): ("EUR", 1.25, "csv"),
        date(2026, 1, 3): ("EUR", 0.2, 'desk, "north"'),
    }


def test_keyed_json_skips_invalid_entries_and_keeps_valid_ones(books, run):
    rates_by_date = {
        "2026-01-01": {"USD": 2, "GBP": "n/a"},
        "2026-01-02": {"USD": "3"},
        "2026-01-03": 4,
        "soon": {"USD": 5},
    }
    for body in (
        json.dumps({"rates": rates_by_date}, indent=1),
        _rates_json(FRESH)[:-1],
        _rates_json(FRESH) + "}",
        "<html>",
        None,
    ):
        books.feed("EUR-USD.keyed.json", body)
    assert run(rates.rates_from_keyed_json) == [
        (1, date(2026, 1, 1), "EUR", "USD", 2.0)
    ]


def test_malformed_json_returns_no_rates(books, run):
    # These payloads are intentionally malformed: none is exactly one valid JSON document.
    for name, body in (
        ("EUR-USD.keyed.json", _rates_json(FRESH)),
        ("EUR-USD.chart.json", _chart_json({FRESH: 2})),
    ):
        for trailing_text in (',"x":1', ',"whole":true}', ",1", "]", " 1"):
            books.feed(name, body + trailing_text)
        books.feed(name, '{"x": NaN, ' + body[1:])
    assert run(rates.rates_from_keyed_json) == run(rates.rates_from_chart_json) == []


def test_inverse_pair_chart_is_inverted_before_taking_daily_max(books, run):
    closes = {
        "2026-06-01T22:59": 8,
        "2026-06-01T23:00": 4,
        "2026-06-02T10:00": 5,
        "2026-06-03": 0,
        "2026-06-15T23:00": 2,
    }
    books.feed("USD-SEK.chart.json", _chart_json(closes))
    actual = index_by_key(
        run(rates.rates_from_chart_json), "rate_date", "from_ccy", "to_ccy", "rate"
    )
    assert actual == {
        date(2026, 6, 1): ("SEK", "USD", 0.125),
        date(2026, 6, 2): ("SEK", "USD", 0.25),
    }


def test_rate_precedence_is_series_then_spot_then_derived(books, run):
    books.rate("EUR", FRESH, 1.25)
    books.rate("GBP", FRESH, 2.5)
    books.rate("CHF", STALE, 2.0)
    books.spot("EUR", "USD", FRESH, 0.0, manual_rate=2.0)
    books.spot("USD", "EUR", FRESH, 0.9)
    books.spot("GBP", "USD", FRESH, -1.0, manual_rate=3.0)
    rates_by_pair = {
        (row.from_ccy, row.to_ccy): (row.rate, row.source)
        for row in run(rates.rate_table_rebuild)
    }
    assert rates_by_pair == {
        ("EUR", "USD"): (1.25, "csv"),
        ("USD", "EUR"): (0.5, "spot"),
        ("GBP", "USD"): (2.5, "csv"),
        ("USD", "GBP"): (0.4, "csv-derived"),
        ("CHF", "USD"): (2.0, "csv"),
        ("USD", "CHF"): (0.5, "csv-derived"),
        ("GBP", "EUR"): (2.0, "cross-derived"),
        ("EUR", "GBP"): (0.5, "cross-derived"),
    }


def test_cross_rates_are_derived_via_configured_base_currency(books, run):
    books.rate("GBP", FRESH, 1.2, to_ccy="EUR")
    books.rate("CHF", FRESH, 0.6, to_ccy="EUR")
    cross_rates = [
        row
        for row in run(rates.rate_table_rebuild, params=Params(base="eur"))
        if row.source == "cross-derived"
    ]
    assert index_by_key(cross_rates, "from_ccy", "rate") == {"GBP": 2.0, "CHF": 0.5}


def test_base_currency_with_only_spot_rates_is_flagged(books, run):
    books.spot("EUR", "USD", FRESH, 1.25)
    books.entry("2020-01-01", -10)
    assert [
        (row.amount_base, row.spot_only) for row in run(views.lines_in_other_base)
    ] == [(-8, True)]


def test_series_are_selected_by_provider_config_and_freshness(books, run):
    # Per currency: the latest date in the keyed, chart and cached series, then the expected choice.
    cases = {
        "AAA": (FRESH, FRESH, FRESH, "keyed"),
        "BBB": (STALE, FRESH, FRESH, "chart"),
        "CCC": (STALE, STALE, FRESH, "keyed"),
        "DDD": (None, STALE, STALE, "cache"),
        "EEE": (None, STALE, None, "chart"),
        "FFF": (None, None, None, "none"),
        "SEK": (FRESH, STALE, FRESH, "chart"),
        "ARS": (FRESH, FRESH, STALE, "cache"),
        "ISK": (FRESH, FRESH, FRESH, "spot"),
    }
    for currency, (keyed_date, chart_date, cached_date, _) in cases.items():
        books.account(currency, currency, closed=1)
        books.feed(
            f"{currency}-USD.keyed.json", _rates_json(FRESH), fetched="2026-05-20"
        )
        books.feed(f"{currency}-USD.keyed.json", keyed_date and _rates_json(keyed_date))
        books.feed(
            f"USD-{currency}.chart.json", chart_date and _chart_json({chart_date: 2})
        )
        if cached_date:
            books.rate(currency, cached_date, 1.0)
    assert index_by_key(run(rates.choose_rate_series), "currency", "choice") == {
        code: case[3] for code, case in cases.items()
    }


def test_inverse_pair_chart_is_used_only_when_direct_chart_is_empty(books, run):
    for currency, direct_chart in (
        ("EUR", _chart_json({STALE: 2})),
        ("GBP", _chart_json({FRESH: None})),
    ):
        books.account(currency, currency)
        books.feed(f"{currency}-USD.chart.json", direct_chart)
        books.feed(f"USD-{currency}.chart.json", _chart_json({FRESH: 4}))
    rates_to_usd = [row for row in run(rates.rate_sync) if row.to_ccy == "USD"]
    assert index_by_key(rates_to_usd, "from_ccy", "days", "last_rate") == {
        "EUR": (1, 2.0),
        "GBP": (1, 0.25),
    }


def test_rate_sync_replaces_entire_series_and_is_idempotent(
    spark, books, run, tmp_path
):
    for currency in ("EUR", "GBP", "ISK"):
        books.account(currency, currency)
        books.rate(currency, "2025-01-01", 1.0)
    books.account("Rand", "ZAR")
    books.feed("EUR-USD.keyed.json", _rates_json(FRESH))
    books.feed("GBP-USD.keyed.json", '{"message": "try later"}')
    output_dir = tmp_path / "out"
    assert_same_rows(
        run(rates.rate_sync, output_dir=output_dir),
        run(rates.rate_sync, output_dir=output_dir),
    )
    cache = index_by_key(
        spark.read.parquet(f"{output_dir}/rate_cache").collect(),
        "from_ccy",
        "rate",
        "source",
    )
    assert cache == {"EUR": (1.5, "keyed"), "GBP": (1.0, "csv")}
    problems = index_by_key(
        spark.read.parquet(f"{output_dir}/left_behind").collect(), "currency", "problem"
    )
    assert problems == {"GBP": "stale", "ZAR": "no series"}


def test_unknown_provider_is_rejected(run):
    with pytest.raises(ValueError, match="unknown provider 'pigeon' for EUR"):
        run(rates.rate_sync, providers={"EUR": "pigeon"})
