"""Parsing the raw landing feed into typed invoice lines, with rejected records set aside.

Each feed record is a comma-separated text line.  Parsing is done with
built-in string and regular-expression functions, so it runs inside Spark's
generated code, record by record, with no Python in the data path:

* a record splits on commas outside double quotes: after a leading comma is
  prepended, each field is a comma followed by a run of plain characters and
  quoted segments, matched left to right in linear time; a record whose
  fields do not join back to the original text (an unclosed quote) has no
  valid split;
* a quoted field loses its quotes and doubled quotes become one;
* every field is checked against its format *before* it is cast, because
  Spark's casts are lenient (they trim blanks and accept exponents).

Only the first delivery of each (source_file, file_line) counts: files are
sometimes delivered twice, whole, days later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import FEED_HEADER

FIELDS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"]

# One field, preceded by its comma: plain characters and "quoted segments" (a doubled quote is two segments).
FIELD = r',((?:[^,"]++|"[^"]*+")*+)'
# Field formats, checked on the raw text.
QUANTITY_FORMAT = r"^-?[0-9]+\z"
DATE_FORMAT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
PRICE_FORMAT = r"^-?[0-9]+(\.[0-9]{1,3})?\z"
CUSTOMER_FORMAT = r"^([0-9]+)(\.0)?\z"

# Rejection reasons, in the order they are tested.
REASONS = ["empty", "field_count", "missing_invoice_no", "bad_quantity", "bad_date", "bad_price", "bad_customer"]


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One record per (source_file, file_line): the one with the smallest feed_offset."""
    row = F.struct("feed_offset", "arrived_at", "payload")
    first = feed.groupBy("source_file", "file_line").agg(F.min_by(row, F.col("feed_offset")).alias("_r"))
    return first.select(
        F.col("_r.feed_offset").alias("feed_offset"),
        "source_file",
        "file_line",
        F.col("_r.arrived_at").alias("arrived_at"),
        F.col("_r.payload").alias("payload"),
    )


def _unquote(field):
    """A field wrapped in double quotes loses them, and doubled quotes inside become one."""
    quoted = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) >= 2)
    stripped = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, stripped).otherwise(field)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse feed records; adds the typed columns, ``is_header`` and ``reason`` (NULL when accepted).

    Works on any DataFrame with a ``payload`` column, batch or streaming.
    """
    p = F.col("payload")
    parts = F.regexp_extract_all(F.concat(F.lit(","), p), F.lit(FIELD), 1)
    staged = records.withColumn("_parts", parts).withColumn(
        "_whole", F.array_join(F.col("_parts"), ",") == p
    )
    # Unquote every field in one array pass; an empty field becomes NULL.
    staged = staged.withColumn(
        "_fields", F.transform("_parts", lambda f: F.when(_unquote(f) != "", _unquote(f)))
    )
    staged = staged.select("*", *[F.get("_fields", i).alias(f"_t_{name}") for i, name in enumerate(FIELDS)])
    text = {name: F.col(f"_t_{name}") for name in FIELDS}
    date_parts = [F.regexp_extract(text["invoice_date"], DATE_FORMAT, i).try_cast("int") for i in range(1, 6)]
    month, day, year, hour, minute = date_parts
    stamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    staged = staged.select(
        "*",
        F.when(text["quantity"].rlike(QUANTITY_FORMAT), text["quantity"].try_cast("int")).alias("_y_quantity"),
        F.when(text["invoice_date"].rlike(DATE_FORMAT), stamp).alias("_y_invoice_date"),
        F.when(text["unit_price"].rlike(PRICE_FORMAT), text["unit_price"].try_cast("decimal(12,3)")).alias(
            "_y_unit_price"
        ),
        F.when(
            text["customer_id"].rlike(CUSTOMER_FORMAT),
            F.regexp_extract(text["customer_id"], CUSTOMER_FORMAT, 1).try_cast("bigint"),
        ).alias("_y_customer_id"),
    )
    typed = {name: F.col(f"_y_{name}") for name in ["quantity", "invoice_date", "unit_price", "customer_id"]}

    def bad(name):
        return text[name].isNotNull() & typed[name].isNull()

    is_header = p == F.lit(FEED_HEADER)
    reason = (
        F.when(p.rlike(r"^\s*$"), F.lit("empty"))
        .when((F.size("_parts") != len(FIELDS)) | ~F.col("_whole"), F.lit("field_count"))
        .when(text["invoice_no"].isNull(), F.lit("missing_invoice_no"))
        .when(bad("quantity"), F.lit("bad_quantity"))
        .when(bad("invoice_date"), F.lit("bad_date"))
        .when(bad("unit_price"), F.lit("bad_price"))
        .when(bad("customer_id"), F.lit("bad_customer"))
    )
    return staged.select(
        *records.columns,
        is_header.alias("is_header"),
        F.when(~is_header, reason).alias("reason"),
        text["invoice_no"].alias("invoice_no"),
        text["stock_code"].alias("stock_code"),
        text["description"].alias("description"),
        typed["quantity"].alias("quantity"),
        typed["invoice_date"].alias("invoice_date"),
        typed["unit_price"].alias("unit_price"),
        typed["customer_id"].alias("customer_id"),
        text["country"].alias("country"),
    )


LOADED_COLUMNS = ["feed_offset", "source_file", "file_line", "arrived_at", *FIELDS]


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("is_header") & F.col("reason").isNull()).select(*LOADED_COLUMNS)


def rejected_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "feed_offset", "source_file", "file_line", "payload", "reason"
    )


def load_line_feed(feed: DataFrame) -> DataFrame:
    """Typed invoice lines from the first delivery of every non-header, valid feed record."""
    return accepted_lines(parse_records(first_deliveries(feed)))


def quarantine_feed_records(feed: DataFrame) -> DataFrame:
    """First deliveries the loader rejects, each with the first reason found."""
    return rejected_records(parse_records(first_deliveries(feed)))


def feed_file_status(feed: DataFrame) -> DataFrame:
    """Per source file: first arrival, deliveries, records, accepted, rejected and redelivered records."""
    per_file = feed.groupBy("source_file").agg(
        F.min("arrived_at").alias("first_arrived"),
        F.count(F.when(F.col("file_line") == 1, F.lit(1))).alias("deliveries"),
        F.countDistinct("file_line").alias("records"),
        F.count(F.lit(1)).alias("_rows"),
    )
    parsed = parse_records(first_deliveries(feed))
    outcome = parsed.groupBy(F.col("source_file").alias("_f")).agg(
        F.count(F.when(~F.col("is_header") & F.col("reason").isNull(), F.lit(1))).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejected"),
    )
    joined = per_file.join(outcome, per_file["source_file"].eqNullSafe(outcome["_f"]), "left")
    return joined.select(
        "source_file",
        "first_arrived",
        "deliveries",
        "records",
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        (F.col("_rows") - F.col("records")).cast("bigint").alias("redelivered_records"),
    )
