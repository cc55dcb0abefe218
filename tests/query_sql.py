"""Every query that has reference SQL, with that SQL."""

from strata.plans import bronze, checks, customers, delivery, gold, history, reconcile, reports, silver, warehouse
from strata.streaming import customers as stream_customers
from strata.streaming import extracts as stream_extracts
from strata.streaming import sales as stream_sales

_BY_CONSTANT = [
    (checks, ["raw_table_row_counts", "dup_customer_ids", "untrimmed_customer_names", "customer_code_values",
              "dup_product_ids", "untrimmed_product_names", "invalid_product_costs", "product_line_codes",
              "product_interval_violations", "unknown_product_categories", "product_end_date_rebuild",
              "sales_date_order_violations", "inconsistent_sales_amounts", "sales_repair_preview",
              "repeated_sales_lines", "birthdate_out_of_range", "demographic_gender_mapping",
              "demographic_gender_labels", "location_country_mapping", "untrimmed_category_fields",
              "maintenance_values", "customers_missing_erp_data", "customer_erp_conflicts", "dim_customer_key_duplicates",
              "dim_product_key_duplicates", "dim_customer_id_duplicates", "dim_product_number_duplicates",
              "orphan_fact_sales", "quality_check_suite"]),
    (bronze, ["extract_parsed_customers", "extract_parsed_products", "extract_parsed_sales",
              "extract_parsed_locations", "extract_parsed_demographics", "extract_parsed_categories",
              "extract_rejects"]),
    (gold, ["dim_customers", "dim_products", "fact_sales"]),
    (warehouse, ["refresh_warehouse"]),
    (delivery, ["merge_customer_delivery"]),
    (history, ["fact_sales_point_in_time", "gross_margin_by_category_year", "product_version_history"]),
    (reconcile, ["delivery_change_report", "sales_layer_reconciliation", "late_order_arrivals"]),
    (customers, ["customer_rfm_scores"]),
    (reports, ["sales_by_month", "sales_by_country_year", "sales_by_category", "top_customers_by_revenue",
               "top_products_per_category", "customer_order_summary", "customers_without_orders",
               "products_without_sales", "monthly_running_total", "category_revenue_yoy",
               "sales_rollup_country_category", "gender_marital_sales_cube", "shipping_lead_times",
               "customer_age_band_sales", "order_totals", "new_customers_by_month", "category_year_pivot",
               "daily_sales_moving_average", "customer_order_intervals", "customer_cohort_retention",
               "basket_product_pairs"]),
]

QUERIES = {name: (getattr(mod, name), getattr(mod, name.upper() + "_SQL")) for mod, names in _BY_CONSTANT
           for name in names}
QUERIES.update({
    "silver_customers": (silver.silver_customers, silver.CLEAN_CUSTOMERS_SQL),
    "silver_products": (silver.silver_products, silver.CLEAN_PRODUCTS_SQL),
    "silver_sales": (silver.silver_sales, silver.CLEAN_SALES_SQL),
    "silver_demographics": (silver.silver_demographics, silver.CLEAN_DEMOGRAPHICS_SQL),
    "silver_locations": (silver.silver_locations, silver.CLEAN_LOCATIONS_SQL),
    "silver_categories": (silver.silver_categories, silver.COPY_CATEGORIES_SQL),
    "stream_silver_sales": (stream_sales.stream_silver_sales, stream_sales.STREAM_SILVER_SALES_SQL),
    "stream_fact_sales": (stream_sales.stream_fact_sales, stream_sales.STREAM_FACT_SALES_SQL),
    "stream_dedup_sales_lines": (stream_sales.stream_dedup_sales_lines, stream_sales.STREAM_DEDUP_SALES_LINES_SQL),
    "stream_daily_sales_totals": (stream_sales.stream_daily_sales_totals, stream_sales.STREAM_DAILY_SALES_TOTALS_SQL),
    "stream_customer_latest": (stream_customers.stream_customer_latest, stream_customers.STREAM_CUSTOMER_LATEST_SQL),
    "stream_extract_rejects": (stream_extracts.stream_extract_rejects, stream_extracts.STREAM_EXTRACT_REJECTS_SQL),
})
