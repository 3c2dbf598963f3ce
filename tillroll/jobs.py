"""One function per report, each taking ``(spark, folder)``.

``folder`` holds the input tables as Parquet (``invoice_lines.parquet``,
``line_feed.parquet``, ``line_amendments.parquet``).  Each function reads what
it needs with a fixed schema and returns a DataFrame, for most reports a lazy one; jobs that maintain
stored tables write them under the session's ``spark.checkpoint.dir`` and
return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import cancellations, churn, demand, next_spend, recommendations, segments
from tillroll.plans import analyses, baskets, customers, feed, history, price_levels, products, quality, sales, sketches, spellings, stores
from tillroll.session import job_folder
from tillroll.sources.tables import read_invoice_lines, read_line_amendments, read_line_feed
from tillroll.streaming import feed_stream, line_streams
from tillroll.streaming.store import BatchTables, replace_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_invoice_lines(spark, folder)


def _tables(spark: SparkSession, job: str, folder: str) -> BatchTables:
    return BatchTables(spark, job_folder(spark, job, folder))


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.null_audit(_lines(spark, folder))


def customer_rank_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.customer_rank_by_country(_lines(spark, folder))


def top_customers_history(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_customers_history(_lines(spark, folder))


def first_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.first_purchase_lines(_lines(spark, folder))


def top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_products_by_country(_lines(spark, folder))


def customer_month_rank(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.customer_month_rank(_lines(spark, folder))


def customer_month_change(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.customer_month_change(_lines(spark, folder))


def customer_next_month_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.customer_next_month_trend(_lines(spark, folder))


def product_active_period(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.product_active_period(_lines(spark, folder))


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.cumulative_revenue(_lines(spark, folder))


def customer_moving_avg(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.customer_moving_avg(_lines(spark, folder))


def product_moving_avg(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.product_moving_avg(_lines(spark, folder))


def customer_forward_spend(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.customer_forward_spend(_lines(spark, folder))


def customer_median_spend(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.customer_median_spend(_lines(spark, folder))


def country_first_last_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.country_first_last_revenue(_lines(spark, folder))


def country_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.country_revenue_summary(_lines(spark, folder))


# Customer reports.


def customer_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_month_rollup(_lines(spark, folder))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_lifetime_summary(_lines(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_cohort_retention(_lines(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_rfm_scores(_lines(spark, folder))


def new_vs_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return customers.new_vs_returning_revenue(_lines(spark, folder))


def customer_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_purchase_gaps(_lines(spark, folder))


def customer_interpurchase_days(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_interpurchase_days(_lines(spark, folder))


def customer_multi_country(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_multi_country(_lines(spark, folder))


def customer_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_revenue_concentration(_lines(spark, folder))


def customer_spend_percentile_in_country(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_spend_percentile_in_country(_lines(spark, folder))


def customer_monthly_spend_filled(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_monthly_spend_filled(_lines(spark, folder))


def customer_churn_flags(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_churn_flags(_lines(spark, folder))


# Invoice, calendar and country reports.


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sales.invoice_totals(_lines(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_cube(_lines(spark, folder))


def cancellation_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sales.cancellation_rate_by_country(_lines(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return sales.basket_size_distribution(_lines(spark, folder))


def hourly_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sales.hourly_weekday_profile(_lines(spark, folder))


def daily_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_revenue_by_country(_lines(spark, folder))


def weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.weekly_revenue(_lines(spark, folder))


def country_month_year_change(spark: SparkSession, folder: str) -> DataFrame:
    return sales.country_month_year_change(_lines(spark, folder))


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_change_drivers(_lines(spark, folder))


def guest_share_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales.guest_share_by_country_month(_lines(spark, folder))


def late_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sales.late_line_counts(_lines(spark, folder))


# Product reports.


def top_products_global(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_global(_lines(spark, folder))


def product_monthly_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_monthly_revenue_rank(_lines(spark, folder))


def product_pareto_80(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_pareto_80(_lines(spark, folder))


def returns_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return products.returns_by_product(_lines(spark, folder))


def price_outlier_lines(spark: SparkSession, folder: str) -> DataFrame:
    return products.price_outlier_lines(_lines(spark, folder))


def product_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    return price_levels.product_price_levels(_lines(spark, folder))


def description_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    return spellings.description_spelling_groups(_lines(spark, folder))


def description_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return products.description_word_counts(_lines(spark, folder))


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_price_changes(_lines(spark, folder))


def stock_code_description_variants(spark: SparkSession, folder: str) -> DataFrame:
    return products.stock_code_description_variants(_lines(spark, folder))


def description_shared_codes(spark: SparkSession, folder: str) -> DataFrame:
    return products.description_shared_codes(_lines(spark, folder))


# Data quality and cleaning.


def exact_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.exact_duplicate_lines(_lines(spark, folder))


def validate_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store clean lines and broken rules as two tables; returns the second."""
    return stores.store_validated_lines(_lines(spark, folder), _tables(spark, "validate_invoice_lines", folder))


def normalize_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.normalize_invoice_lines(_lines(spark, folder))


# Line history: redeliveries and amendments.


def dedupe_redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    return history.dedupe_redelivered_lines(_lines(spark, folder))


def apply_line_amendments(spark: SparkSession, folder: str) -> DataFrame:
    """Store the current lines, each with its amendments, and return them."""
    current = history.apply_line_amendments(_lines(spark, folder), read_line_amendments(spark, folder))
    return replace_table(_tables(spark, "apply_line_amendments", folder), "current_lines", current)


def lines_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return history.lines_as_of(_lines(spark, folder), read_line_amendments(spark, folder))


def orphan_amendments(spark: SparkSession, folder: str) -> DataFrame:
    return history.orphan_amendments(_lines(spark, folder), read_line_amendments(spark, folder))


def revenue_restatement_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return history.revenue_restatement_by_month(_lines(spark, folder), read_line_amendments(spark, folder))


def match_cancellations_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    return history.match_cancellations_to_sales(_lines(spark, folder))


# The landing feed.


def load_line_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Store the feed's lines and its rejected records as two tables; returns the lines."""
    return stores.store_feed(read_line_feed(spark, folder), _tables(spark, "load_line_feed", folder))


def quarantine_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Store the feed's rejected records and return them."""
    rejected = feed.quarantine_feed_records(read_line_feed(spark, folder))
    return replace_table(_tables(spark, "quarantine_feed_records", folder), "rejected", rejected)


def feed_file_status(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_file_status(read_line_feed(spark, folder))


# Streaming jobs: tables and progress stay in one folder per job and input under spark.checkpoint.dir,
# so a later call goes on where an earlier one stopped.


def stream_line_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed_stream.stream_line_feed(spark, folder, job_folder(spark, "stream_line_feed", folder))


def stream_country_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return feed_stream.stream_country_month_revenue(spark, folder, job_folder(spark, "stream_country_month_revenue", folder))


def stream_late_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return line_streams.stream_late_line_quarantine(spark, folder, job_folder(spark, "stream_late_line_quarantine", folder))


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return line_streams.stream_daily_revenue(spark, folder, job_folder(spark, "stream_daily_revenue", folder))


def stream_hourly_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return line_streams.stream_hourly_top_products(spark, folder, job_folder(spark, "stream_hourly_top_products", folder))


def stream_customer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return line_streams.stream_customer_sessions(spark, folder, job_folder(spark, "stream_customer_sessions", folder))


def stream_amendment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return line_streams.stream_amendment_upsert(spark, folder, job_folder(spark, "stream_amendment_upsert", folder))


# Jobs that write tables.


def export_lines_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Export the lines into month and country folders; a rerun replaces the current version."""
    return stores.export_lines_by_month(_lines(spark, folder), job_folder(spark, "export_lines_by_month", folder))


def incremental_month_rollup_merge(spark: SparkSession, folder: str) -> DataFrame:
    return stores.incremental_month_rollup_merge(spark, folder, job_folder(spark, "incremental_month_rollup_merge", folder))


def retail_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    return stores.retail_analysis_run(_lines(spark, folder), _tables(spark, "retail_analysis_run", folder))


def export_ordered_reports(spark: SparkSession, folder: str) -> DataFrame:
    return stores.export_ordered_reports(_lines(spark, folder), _tables(spark, "export_ordered_reports", folder))


def refresh_current_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the clean, current sales of the lines and the feed."""
    sources = _lines(spark, folder), read_line_amendments(spark, folder), read_line_feed(spark, folder)
    return stores.refresh_current_sales(*sources, _tables(spark, "refresh_current_sales", folder))


# Approximate aggregates.


def approx_distinct_customers_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_country_month(_lines(spark, folder))


def approx_price_quantiles_by_code(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_price_quantiles_by_code(_lines(spark, folder))


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_heavy_hitter_products(_lines(spark, folder))


# Baskets and similarity.


def product_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_pair_cooccurrence(_lines(spark, folder))


def product_copurchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_copurchase_rank(_lines(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_product_sets(_lines(spark, folder))


def next_purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.next_purchase_sequences(_lines(spark, folder))


def similar_customer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.similar_customer_pairs(_lines(spark, folder))


# Models, as of the day after the last trading day.


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for every known customer."""
    return recommendations.recommend_products(_lines(spark, folder), customers.DEFAULT_AS_OF)


def customer_churn_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each customer buys nothing in the next 90 days."""
    return churn.predict_churn(_lines(spark, folder), customers.DEFAULT_AS_OF)


def monthly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Net units of each stock code in the month that was under way, from the complete months before it."""
    return demand.forecast_demand(_lines(spark, folder), customers.DEFAULT_AS_OF.replace(day=1))


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Four groups of customers by recency, frequency and spend."""
    return segments.segment_customers(_lines(spark, folder), customers.DEFAULT_AS_OF)


def next_month_spend_regression(spark: SparkSession, folder: str) -> DataFrame:
    """What each customer spends in the next month they buy in; the last two complete months are kept out of learning."""
    until = customers.DEFAULT_AS_OF.replace(day=1)
    return next_spend.predict_next_spend(_lines(spark, folder), until, until.replace(month=until.month - 2))


def cancellation_risk_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each sold line is cancelled later."""
    return cancellations.cancellation_risk(_lines(spark, folder), customers.DEFAULT_AS_OF)
