"""Business metrics and views equal plain SQL statements of the same definitions (DuckDB)."""

from __future__ import annotations

import pytest

from shopcast.operators import campaigns, metrics, views
from shopcast.plans import business
from tests.oracle import assert_matches

CASES = {
    "line_measures": (business.line_measures, views.LINE_MEASURES_SQL),
    "product_margin": (business.product_margin, views.PRODUCT_MARGIN_SQL),
    "delay_buckets": (business.delay_buckets, views.DELAY_BUCKETS_SQL),
    "order_lines_enriched": (business.order_lines_enriched, views.ORDER_LINES_ENRICHED_SQL),
    "returns_enriched": (business.returns_enriched, views.RETURNS_ENRICHED_SQL),
    "review_experience": (business.review_experience, views.REVIEW_EXPERIENCE_SQL),
    "repeat_customer_orders": (business.repeat_customer_orders, views.REPEAT_CUSTOMER_ORDERS_SQL),
    "order_gaps": (business.order_gaps, views.ORDER_GAPS_SQL),
    "normalize_labels": (business.normalize_labels, views.NORMALIZE_LABELS_SQL),
    "period_labels": (business.period_labels, views.PERIOD_LABELS_SQL),
    "order_gap_stats": (business.order_gap_stats, metrics.ORDER_GAP_STATS_SQL),
    "segment_margin": (business.segment_margin, metrics.SEGMENT_MARGIN_SQL),
    "category_return_reasons": (business.category_return_reasons, metrics.CATEGORY_RETURN_REASONS_SQL),
    "source_bounce": (business.source_bounce, metrics.SOURCE_BOUNCE_SQL),
    "promo_usage": (business.promo_usage, metrics.PROMO_USAGE_SQL),
    "orders_by_age_group": (business.orders_by_age_group, metrics.ORDERS_BY_AGE_GROUP_SQL),
    "region_revenue": (business.region_revenue, metrics.REGION_REVENUE_SQL),
    "region_monthly": (business.region_monthly, metrics.REGION_MONTHLY_SQL),
    "cancelled_payment_mix": (business.cancelled_payment_mix, metrics.CANCELLED_PAYMENT_MIX_SQL),
    "return_rate_by_size": (business.return_rate_by_size, metrics.RETURN_RATE_BY_SIZE_SQL),
    "installment_value": (business.installment_value, metrics.INSTALLMENT_VALUE_SQL),
    "sales_monthly": (business.sales_monthly, metrics.SALES_MONTHLY_SQL),
    "category_monthly": (business.category_monthly, metrics.CATEGORY_MONTHLY_SQL),
    "category_contribution": (business.category_contribution, metrics.CATEGORY_CONTRIBUTION_SQL),
    "channel_device": (business.channel_device, metrics.CHANNEL_DEVICE_SQL),
    "channel_summary": (business.channel_summary, metrics.CHANNEL_SUMMARY_SQL),
    "traffic_quality": (business.traffic_quality, metrics.TRAFFIC_QUALITY_SQL),
    "return_rate_by_group": (business.return_rate_by_group, metrics.RETURN_RATE_BY_GROUP_SQL),
    "shipping_experience": (business.shipping_experience, metrics.SHIPPING_EXPERIENCE_SQL),
    "lost_sales": (business.lost_sales, metrics.LOST_SALES_SQL),
    "inventory_category_summary": (business.inventory_category_summary, metrics.INVENTORY_CATEGORY_SUMMARY_SQL),
    "inventory_segment_monthly": (business.inventory_segment_monthly, metrics.INVENTORY_SEGMENT_MONTHLY_SQL),
    "sku_inventory_risk": (business.sku_inventory_risk, metrics.SKU_INVENTORY_RISK_SQL),
    "sku_sell_through_monthly": (business.sku_sell_through_monthly, metrics.SKU_SELL_THROUGH_MONTHLY_SQL),
    "portfolio_quadrants": (business.portfolio_quadrants, metrics.PORTFOLIO_QUADRANTS_SQL),
    "top_k_per_group": (business.top_k_per_group, metrics.TOP_K_PER_GROUP_SQL),
    "peak_trough": (business.peak_trough, metrics.PEAK_TROUGH_SQL),
    "top_k_share": (business.top_k_share, metrics.TOP_K_SHARE_SQL),
    "top_return_groups": (business.top_return_groups, metrics.TOP_RETURN_GROUPS_SQL),
    "promo_campaign_results": (business.promo_campaign_results, campaigns.PROMO_CAMPAIGN_RESULTS_SQL),
    "traffic_lead_profile": (business.traffic_lead_profile, campaigns.TRAFFIC_LEAD_PROFILE_SQL),
    "return_reason_share": (business.return_reason_share, metrics.RETURN_REASON_SHARE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    run, sql = CASES[name]
    assert_matches(run(spark, root), sql, root)
