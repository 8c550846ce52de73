"""Build all dashboard panels from the lake's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartlake.contracts import ITEMS, ORDERS, PAYMENTS, REVIEWS
from cartlake.kpis import categories, delivery, payments, reviews
from cartlake.kpis.periods import DEFAULT_PERIOD, Period
from cartlake.lake.layout import Lake


def build_panels(
    lake: Lake, period: Period = DEFAULT_PERIOD, state: str | None = None
) -> dict[str, DataFrame]:
    """Return each panel's DataFrame, keyed by name. Missing tables are treated as empty.

    ``period`` filters all delivery panels; ``state`` filters only the delivery breakdowns.
    """
    orders_df = lake.gold[ORDERS].scan()
    items_df = lake.gold.read(ITEMS)
    reviews_df = lake.gold.read(REVIEWS)
    payments_df = lake.gold.read(PAYMENTS)
    return {
        "delivery_overview": delivery.overview(orders_df, period),
        "late_rate_trend": delivery.late_rate_trend(orders_df, period),
        "distinct_states": delivery.get_distinct_states(orders_df, period),
        "delay_histogram": delivery.delay_histogram(orders_df, period, state),
        "state_performance": delivery.state_performance(orders_df, period, state),
        "top_states": delivery.top_states(orders_df, period, state),
        "review_overview": reviews.overview(reviews_df),
        "score_distribution": reviews.score_distribution(reviews_df),
        "sentiment_distribution": reviews.sentiment_distribution(reviews_df),
        "complaint_signals": reviews.complaint_signals(lake.silver.read(REVIEWS)),
        "payment_overview": payments.overview(payments_df),
        "payment_by_method": payments.summarize_by_method(payments_df),
        "category_overview": categories.compute_overview(items_df),
        "category_performance": categories.compute_performance(items_df),
        "top_categories": categories.top_categories(items_df),
        "high_freight_categories": categories.get_high_freight_categories(items_df),
    }
