"""Parse landed exchange-rate files. The file name determines the currency pair and the format:

``FROM-TO.csv``
    A header line, then date, rate and an optional source.
``FROM-TO.keyed.json``
    An object ``rates`` that maps each date to rates by currency.
``FROM-TO.chart.json``
    Parallel arrays of Unix timestamps and closing rates.

Malformed files and invalid records are skipped without failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_csv,
    from_json,
    lit,
    posexplode,
    split,
    to_json,
    try_variant_get,
)

from daybook.functions.dates import UNIX_EPOCH, seconds_to_date, parse_iso_date
from daybook.params import Params

CSV, KEYED, CHART = "csv", "keyed", "chart"
EXTENSIONS = {CSV: r"csv", KEYED: r"keyed\.json", CHART: r"chart\.json"}

CSV_RECORD_SCHEMA = "day string, figure string, source string"
# Each day's entries are parsed as a variant so that one non-numeric value doesn't invalidate the others.
KEYED_BODY_SCHEMA = "struct<rates: map<string, variant>>"
CHART_BODY_SCHEMA = """struct<chart: struct<result: array<struct<
    timestamp: array<double>, indicators: struct<quote: array<struct<close: array<double>>>>>>>>"""

DECIMAL_NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Daily bars are timestamped at midnight London time, which in summer is 23:00 UTC the day before.
BAR_OFFSET_SECONDS = 3600

_FEED_COLUMNS = ("feed_id", "fetched_at", "provider", "reversed", "from_ccy", "to_ccy")


def read_feed_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a folder or glob into the ``rate_feeds`` schema."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(
            "xxhash64(path, modificationTime) AS feed_id",
            "_metadata.file_name",
            "modificationTime AS fetched_at",
            "make_valid_utf8(string(content)) AS body",
        )
    )


def get_latest_feeds(feeds: DataFrame) -> DataFrame:
    """Return the latest fetch for each file name, whether or not it is valid.

    The latest ids are selected without reading ``body``, and older bodies are never parsed.
    """
    latest_ids = feeds.groupBy("file_name").agg(
        expr("max_by(feed_id, struct(fetched_at, feed_id)) AS feed_id")
    )
    return feeds.join(latest_ids.select("feed_id"), "feed_id", "left_semi")


def parse_daily_rates(
    feeds: DataFrame, params: Params, providers: Sequence[str] = tuple(EXTENSIONS)
) -> DataFrame:
    """Return one rate per feed and day, deduplicating feeds that were delivered more than once."""
    preferred_record = expr("max(struct(precedence, rate, source)) AS winner")
    return (
        parse_observations(feeds, params, providers)
        .groupBy(*_FEED_COLUMNS, "rate_date")
        .agg(preferred_record)
        .selectExpr(*_FEED_COLUMNS, "rate_date", "winner.rate", "winner.source")
    )


def parse_observations(
    feeds: DataFrame, params: Params, providers: Sequence[str] = tuple(EXTENSIONS)
) -> DataFrame:
    """Parse all valid records from the feeds. There is no shuffle, so ``feeds`` may be a streaming DataFrame.

    If a feed has several records for one day, the highest ``precedence`` takes priority, with ties broken by
    the highest ``rate``.
    """
    parsers = {
        CSV: _parse_csv_records,
        KEYED: _parse_keyed_records,
        CHART: lambda df: _parse_chart_records(df, params),
    }
    provider_dfs = (
        parsers[provider](_filter_provider_feeds(feeds, provider)).selectExpr(
            *_FEED_COLUMNS, "rate_date", "precedence", "rate", "source"
        )
        for provider in providers
    )
    return reduce(DataFrame.union, provider_dfs).filter(
        "rate_date IS NOT NULL AND rate > 0 AND rate < double('inf')"
    )


def _filter_provider_feeds(feeds: DataFrame, provider: str) -> DataFrame:
    return feeds.filter(
        col("file_name").rlike(rf"\A[A-Z]{{3}}-[A-Z]{{3}}\.{EXTENSIONS[provider]}\z")
    ).selectExpr(
        "*",
        "substring(file_name, 1, 3) AS from_ccy",
        "substring(file_name, 5, 3) AS to_ccy",
        f"'{provider}' AS provider",
        f"'{provider}' AS source",
        "false AS reversed",
        "0 AS precedence",
    )


def _prevent_reparsing(value: Column) -> Column:
    """Wrap a value in ``explode`` so the optimizer doesn't re-parse it in every filter on its fields."""
    return explode(array(value))


def _parse_csv_records(feeds: DataFrame) -> DataFrame:
    """Parse CSV feeds. Later lines take precedence over earlier ones for the same day."""
    record = from_csv("line", CSV_RECORD_SCHEMA, {"escape": '"'})
    return (
        feeds.select(
            *_FEED_COLUMNS,
            posexplode(split("body", r"\r?\n|\r\z")).alias("precedence", "line"),
        )
        .filter("precedence > 0")
        .withColumn("record", _prevent_reparsing(record))
        .filter(col("record.figure").rlike(DECIMAL_NUMBER_PATTERN))
        .withColumns(
            {
                "rate_date": parse_iso_date("record.day"),
                "rate": expr("try_cast(record.figure AS double)"),
                "source": expr("if(record.source != '', record.source, provider)"),
            }
        )
    )


def _parse_json_documents(feeds: DataFrame, schema: str) -> DataFrame:
    """Replace ``body`` with the parsed ``document``, keeping only bodies that are exactly one valid JSON document.

    ``from_json`` alone would accept trailing garbage. The body is therefore parsed both as an object
    field and as an array element, since no trailing garbage is valid in both contexts.
    """
    wrapped_body = concat(lit('{"document":'), "body", lit(',"whole":true}'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return (
        feeds.filter("json_array_length('[' || body || ']') = 1")
        .withColumn(
            "parsed",
            _prevent_reparsing(
                from_json(
                    wrapped_body, f"document {schema}, whole boolean", strict_options
                )
            ),
        )
        .filter("parsed.whole")
        .withColumn("document", col("parsed.document"))
        .drop("body", "parsed")
    )


def _parse_keyed_records(feeds: DataFrame) -> DataFrame:
    """Parse date-keyed JSON feeds. Quoted numbers keep their quotes in ``to_json``, so they cast to a null rate."""
    rate_variant = try_variant_get("entries", concat(lit("$."), "to_ccy"), "variant")
    return (
        _parse_json_documents(feeds, KEYED_BODY_SCHEMA)
        .selectExpr("*", "explode(document.rates) AS (day, entries)")
        .withColumns(
            {
                "rate_date": parse_iso_date("day"),
                "rate": _prevent_reparsing(to_json(rate_variant).try_cast("double")),
            }
        )
    )


def _parse_chart_records(feeds: DataFrame, params: Params) -> DataFrame:
    """Parse chart JSON feeds. Some currencies are only quoted from the pivot currency, so those rates are inverted."""
    bars_expr = """inline(arrays_zip(
        get(document.chart.result, 0).timestamp,
        get(get(document.chart.result, 0).indicators.quote, 0).close)) AS (stamp, close)"""
    is_from_pivot = col("from_ccy") == params.pivot
    return (
        _parse_json_documents(feeds, CHART_BODY_SCHEMA)
        .selectExpr("*", bars_expr)
        .withColumn("reversed", is_from_pivot)
        .withColumns(
            {
                "from_ccy": expr("if(reversed, to_ccy, from_ccy)"),
                "to_ccy": expr("if(reversed, from_ccy, to_ccy)"),
                "rate": expr("if(reversed, try_divide(1, close), close)"),
                "rate_date": seconds_to_date(
                    f"(stamp + {BAR_OFFSET_SECONDS})", UNIX_EPOCH
                ),
            }
        )
        .filter(col("rate_date") <= params.today)
    )
