"""Every query with a DuckDB statement returns the statement's rows.

Each query runs in Spark over the tables and its statement runs in DuckDB
over the same Parquet files; the row multisets must agree, floats to a
relative 1e-9.  Both the clean tables and the odd ones (nulls, repeated
rows, repeated keys) are checked.
"""

from __future__ import annotations

import pytest

from memberlens.plans import members, products, profile, purchases, quality, rfm
from memberlens.streaming import jobs
from tests.compare import differences

CASES = {
    "rfm_summary": (rfm.rfm_summary, rfm.RFM_SUMMARY_SQL),
    "rfm_analysis_date": (rfm.rfm_analysis_date, rfm.RFM_ANALYSIS_DATE_SQL),
    "rfm_summary_elapsed": (rfm.rfm_summary_elapsed, rfm.RFM_SUMMARY_ELAPSED_SQL),
    "rfm_frequency_histogram": (rfm.rfm_frequency_histogram, rfm.RFM_FREQUENCY_HISTOGRAM_SQL),
    "rfm_monetary_box": (rfm.rfm_monetary_box, rfm.RFM_MONETARY_BOX_SQL),
    "purchase_month_totals": (purchases.purchase_month_totals, purchases.PURCHASE_MONTH_TOTALS_SQL),
    "first_purchase_cohort": (purchases.first_purchase_cohort, purchases.FIRST_PURCHASE_COHORT_SQL),
    "purchase_cohort_retention": (purchases.purchase_cohort_retention, purchases.PURCHASE_COHORT_RETENTION_SQL),
    "top_customers_by_purchases": (purchases.top_customers_by_purchases, purchases.TOP_CUSTOMERS_BY_PURCHASES_SQL),
    "purchase_null_counts": (purchases.purchase_null_counts, purchases.PURCHASE_NULL_COUNTS_SQL),
    "standardise_members": (members.standardise_members, members.STANDARDISE_MEMBERS_SQL),
    "cohort_year": (members.cohort_year, members.COHORT_YEAR_SQL),
    "cohort_month": (members.cohort_month, members.COHORT_MONTH_SQL),
    "cohort_year_type": (members.cohort_year_type, members.COHORT_YEAR_TYPE_SQL),
    "cohort_year_channel": (members.cohort_year_channel, members.COHORT_YEAR_CHANNEL_SQL),
    "cohort_year_cardcolor": (members.cohort_year_cardcolor, members.COHORT_YEAR_CARDCOLOR_SQL),
    "join_month_counts": (members.join_month_counts, members.JOIN_MONTH_COUNTS_SQL),
    "age_histogram": (members.age_histogram, members.AGE_HISTOGRAM_SQL),
    "age_box": (members.age_box, members.AGE_BOX_SQL),
    "age_box_by_type": (members.age_box_by_type, members.AGE_BOX_BY_TYPE_SQL),
    "age_box_by_cardcolor": (members.age_box_by_cardcolor, members.AGE_BOX_BY_CARDCOLOR_SQL),
    "age_box_by_channel": (members.age_box_by_channel, members.AGE_BOX_BY_CHANNEL_SQL),
    "age_outliers": (members.age_outliers, members.AGE_OUTLIERS_SQL),
    "label_codes": (members.label_codes, members.LABEL_CODES_SQL),
    "encode_labels": (members.encode_labels, members.ENCODE_LABELS_SQL),
    "correlation_matrix": (members.correlation_matrix, members.CORRELATION_MATRIX_SQL),
    "top_postcodes": (members.top_postcodes, members.TOP_POSTCODES_SQL),
    "household_sizes": (members.household_sizes, members.HOUSEHOLD_SIZES_SQL),
    "schema_profile": (profile.schema_profile, profile.SCHEMA_PROFILE_SQL),
    "null_counts": (profile.null_counts, profile.NULL_COUNTS_SQL),
    "category_values": (profile.category_values, profile.CATEGORY_VALUES_SQL),
    "category_counts": (profile.category_counts, profile.CATEGORY_COUNTS_SQL),
    "category_order": (profile.category_order, profile.CATEGORY_ORDER_SQL),
    "join_date_quality": (quality.join_date_quality, quality.JOIN_DATE_QUALITY_SQL),
    "unmapped_values": (quality.unmapped_values, quality.UNMAPPED_VALUES_SQL),
    "member_key_conflicts": (quality.member_key_conflicts, quality.MEMBER_KEY_CONFLICTS_SQL),
    "duplicate_report": (quality.duplicate_report, quality.DUPLICATE_REPORT_SQL),
    "source_inventory": (quality.source_inventory, quality.SOURCE_INVENTORY_SQL),
    "source_preview": (quality.source_preview, quality.SOURCE_PREVIEW_SQL),
    "standardise_travel_bookings": (products.standardise_travel_bookings, products.STANDARDISE_TRAVEL_BOOKINGS_SQL),
    "standardise_golf_trips": (products.standardise_golf_trips, products.STANDARDISE_GOLF_TRIPS_SQL),
    "standardise_insurance_policies": (
        products.standardise_insurance_policies, products.STANDARDISE_INSURANCE_POLICIES_SQL
    ),
    "booking_cohort_month": (products.booking_cohort_month, products.BOOKING_COHORT_MONTH_SQL),
    "travel_category_counts": (products.travel_category_counts, products.TRAVEL_CATEGORY_COUNTS_SQL),
    "travel_top_products": (products.travel_top_products, products.TRAVEL_TOP_PRODUCTS_SQL),
    "insurance_product_counts": (products.insurance_product_counts, products.INSURANCE_PRODUCT_COUNTS_SQL),
    "golf_product_counts": (products.golf_product_counts, products.GOLF_PRODUCT_COUNTS_SQL),
    "golf_trip_duration_histogram": (
        products.golf_trip_duration_histogram, products.GOLF_TRIP_DURATION_HISTOGRAM_SQL
    ),
    "insurance_duration_box": (products.insurance_duration_box, products.INSURANCE_DURATION_BOX_SQL),
    "product_affinity": (products.product_affinity, products.PRODUCT_AFFINITY_SQL),
    "policy_overlap": (products.policy_overlap, products.POLICY_OVERLAP_SQL),
    "member_activity_summary": (products.member_activity_summary, products.MEMBER_ACTIVITY_SUMMARY_SQL),
    "rfm_summary_stream": (jobs.rfm_summary_stream, jobs.RFM_SUMMARY_STREAM_SQL),
    "daily_spend_stream": (jobs.daily_spend_stream, jobs.DAILY_SPEND_SQL),
    "member_dedup_stream": (jobs.member_dedup_stream, jobs.MEMBER_DEDUP_STREAM_SQL),
    "booking_counts_stream": (jobs.booking_counts_stream, jobs.BOOKING_COUNTS_SQL),
    "scan_declared_schema": (rfm.declared_purchases, rfm.PURCHASES_SQL),
    "rfm_write_read": (rfm.written_rfm_summary, rfm.RFM_SUMMARY_SQL),
    "deduplicate": (members.deduplicated_members, quality.DISTINCT_MEMBERS_SQL),
    "translate_columns": (members.renamed_members, members.RENAMED_MEMBERS_SQL),
    "translate_values": (members.recoded_members, members.TRANSLATED_MEMBERS_SQL),
    "join_date_parts": (members.join_date_parts, members.JOIN_DATE_PARTS_SQL),
    "member_churn_by_cohort": (members.member_churn_by_cohort, members.MEMBER_CHURN_BY_COHORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_statement_on_clean_tables(spark, sf001, name):
    query, sql = CASES[name]
    assert differences(query(spark, sf001), sf001, sql) == []


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_statement_on_odd_tables(spark, odd, name):
    query, sql = CASES[name]
    assert differences(query(spark, odd), odd, sql) == []
