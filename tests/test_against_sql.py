"""Every query whose result SQL can state exactly, compared row for row with DuckDB on the same files:
at sf0.01 and on the small copy of the tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_folder
from tillwise.plans import backups, checkout, contacts, customers, demand, loyalty, menu, orders, sales, visits

CASES = [
    (checkout.run_catalog_listing, checkout.CATALOG_LISTING_SQL),
    (checkout.run_request_validation, checkout.REQUEST_VALIDATION_SQL),
    (checkout.run_stock_allocation, checkout.STOCK_ALLOCATION_SQL),
    (checkout.run_cart_lines, checkout.CART_LINES_SQL),
    (checkout.run_remaining_stock, checkout.REMAINING_STOCK_SQL),
    (checkout.run_delivery_fee, checkout.DELIVERY_FEE_SQL),
    (checkout.run_undeliverable_sessions, checkout.UNDELIVERABLE_SESSIONS_SQL),
    (checkout.run_final_bill, checkout.FINAL_BILL_SQL),
    (checkout.run_bill_line_text, checkout.BILL_LINE_TEXT_SQL),
    (checkout.run_item_demand_summary, checkout.ITEM_DEMAND_SUMMARY_SQL),
    (checkout.run_checkout_batch, checkout.CHECKOUT_BATCH_SQL),
    (checkout.run_session_funnel, checkout.SESSION_FUNNEL_SQL),
    (sales.run_purchases_ingest, sales.PURCHASES_INGEST_SQL),
    (sales.run_daily_product_sales, sales.DAILY_PRODUCT_SALES_SQL),
    (sales.run_orphan_purchases, sales.ORPHAN_PURCHASES_SQL),
    (sales.run_customer_id_variants, sales.CUSTOMER_ID_VARIANTS_SQL),
    (sales.run_purchase_arrival_lag, sales.PURCHASE_ARRIVAL_LAG_SQL),
    (loyalty.run_spend_before_joining, loyalty.SPEND_BEFORE_JOINING_SQL),
    (loyalty.run_product_point_rates, loyalty.PRODUCT_POINT_RATES_SQL),
    (loyalty.run_loyalty_points, loyalty.LOYALTY_POINTS_SQL),
    (loyalty.run_promo_points, loyalty.PROMO_POINTS_SQL),
    (loyalty.run_customer_visit_dates, loyalty.CUSTOMER_VISIT_DATES_SQL),
    (loyalty.run_bonus_week_flags, loyalty.BONUS_WEEK_FLAGS_SQL),
    (loyalty.run_points_ledger, loyalty.POINTS_LEDGER_SQL),
    (loyalty.run_monthly_points_statement, loyalty.MONTHLY_POINTS_STATEMENT_SQL),
    (loyalty.run_customer_loyalty_profile, loyalty.CUSTOMER_LOYALTY_PROFILE_SQL),
    (loyalty.run_member_conversion_summary, loyalty.MEMBER_CONVERSION_SUMMARY_SQL),
    (loyalty.run_member_monthly_retention, loyalty.MEMBER_MONTHLY_RETENTION_SQL),
    (loyalty.run_member_spend, loyalty.MEMBER_SPEND_SQL),
    (loyalty.run_customer_spend, loyalty.CUSTOMER_SPEND_SQL),
    (loyalty.run_visit_days, loyalty.VISIT_DAYS_SQL),
    (loyalty.run_first_purchase, loyalty.FIRST_PURCHASE_SQL),
    (loyalty.run_top_product, loyalty.TOP_PRODUCT_SQL),
    (loyalty.run_customer_product_counts, loyalty.CUSTOMER_PRODUCT_COUNTS_SQL),
    (loyalty.run_favourite_products, loyalty.FAVOURITE_PRODUCTS_SQL),
    (loyalty.run_first_after_joining, loyalty.FIRST_AFTER_JOINING_SQL),
    (loyalty.run_last_up_to_joining, loyalty.LAST_UP_TO_JOINING_SQL),
    (loyalty.run_last_before_joining, loyalty.LAST_BEFORE_JOINING_SQL),
    (orders.run_customer_order_totals, orders.CUSTOMER_ORDER_TOTALS_SQL),
    (orders.run_customer_totals_from_lines, orders.CUSTOMER_TOTALS_FROM_LINES_SQL),
    (orders.run_customer_orders_grand_total, orders.CUSTOMER_ORDERS_GRAND_TOTAL_SQL),
    (orders.run_customer_orders_own_total, orders.CUSTOMER_ORDERS_OWN_TOTAL_SQL),
    (orders.run_credit_ranking, orders.CREDIT_RANKING_SQL),
    (orders.run_second_by_credit, orders.SECOND_BY_CREDIT_SQL),
    (orders.run_quantity_bands, orders.QUANTITY_BANDS_SQL),
    (orders.run_order_totals_report, orders.ORDER_TOTALS_REPORT_SQL),
    (orders.run_orders_without_lines, orders.ORDERS_WITHOUT_LINES_SQL),
    (orders.run_order_lines_audit, orders.ORDER_LINES_AUDIT_SQL),
    (orders.run_top_customers_by_country, orders.TOP_CUSTOMERS_BY_COUNTRY_SQL),
    (orders.run_order_status_summary, orders.ORDER_STATUS_SUMMARY_SQL),
    (contacts.run_contact_edits_apply, contacts.CONTACT_EDITS_APPLY_SQL),
    (contacts.run_contact_tombstones, contacts.CONTACT_TOMBSTONES_SQL),
    (contacts.run_edit_batch_validation, contacts.EDIT_BATCH_VALIDATION_SQL),
    (contacts.run_contact_constraint_violations, contacts.CONTACT_CONSTRAINT_VIOLATIONS_SQL),
    (contacts.run_contact_snapshot_clone, contacts.CONTACT_SNAPSHOT_CLONE_SQL),
    (contacts.run_contact_backup_sync, contacts.CONTACT_BACKUP_SYNC_SQL),
    (backups.run_contact_daily_backup_sync, backups.CONTACT_DAILY_BACKUP_SYNC_SQL),
    (backups.run_contact_backup_restore, backups.CONTACT_BACKUP_RESTORE_SQL),
    (menu.run_menu_feed_load, menu.MENU_FEED_LOAD_SQL),
    (menu.run_menu_feed_merge, menu.MENU_FEED_MERGE_SQL),
    (menu.run_menu_price_changes, menu.MENU_PRICE_CHANGES_SQL),
    (visits.run_till_lines_load, visits.TILL_LINES_LOAD_SQL),
    (visits.run_customer_visit_rhythm, visits.CUSTOMER_VISIT_RHYTHM_SQL),
    (visits.run_products_bought_together, visits.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (orders.run_account_value_classes, orders.ACCOUNT_VALUE_CLASSES_SQL),
    (customers.run_last_visit_before_purchase, customers.LAST_VISIT_BEFORE_PURCHASE_SQL),
    (customers.run_visit_streaks, customers.VISIT_STREAKS_SQL),
    (customers.run_return_odds, customers.RETURN_ODDS_SQL),
    (checkout.run_store_restock_levels, checkout.STORE_RESTOCK_LEVELS_SQL),
    (demand.run_combined_sales_load, demand.COMBINED_SALES_LOAD_SQL),
    (orders.run_credit_exposure, orders.CREDIT_EXPOSURE_SQL),
    (sales.run_customer_id_rekey, sales.CUSTOMER_ID_REKEY_SQL),
    (contacts.run_contact_version_history, contacts.CONTACT_VERSION_HISTORY_SQL),
    (checkout.run_lost_item_requests, checkout.LOST_ITEM_REQUESTS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, sql", CASES, ids=[run.__name__.removeprefix("run_") for run, _ in CASES])
def test_query_matches_sql(spark, run, sql, folder_name):
    folder = data_folder(folder_name)
    assert_same_rows(run(spark, folder), folder, sql)
