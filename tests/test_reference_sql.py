"""Every query with a SQL statement of what it returns is compared with DuckDB over the same tables."""

import pytest
from compare import assert_same

from parcelwise import jobs
from parcelwise.operators import baskets, customers, geo, insights, lanes, lateness, orders, payments, prior, quality
from parcelwise.plans import features, rules
from parcelwise.sources import catalog
from parcelwise.streaming import reviews

CASES = {
    "order_features": (jobs.feature_table, features.ORDER_FEATURES_SQL),
    "delivered_orders": (jobs.delivered_orders, orders.DELIVERED_ORDERS_SQL),
    "on_time_label": (jobs.on_time_label, orders.ON_TIME_LABEL_SQL),
    "delivery_delay_days": (jobs.delivery_delay_days, orders.DELIVERY_DELAY_DAYS_SQL),
    "time_to_estimated_days": (jobs.time_to_estimated_days, orders.TIME_TO_ESTIMATED_DAYS_SQL),
    "time_to_approved_hours": (jobs.time_to_approved_hours, orders.TIME_TO_APPROVED_HOURS_SQL),
    "purchase_hour": (jobs.purchase_hour, orders.PURCHASE_HOUR_SQL),
    "purchase_dayofweek": (jobs.purchase_dayofweek, orders.PURCHASE_DAYOFWEEK_SQL),
    "payment_totals": (jobs.payment_totals, payments.PAYMENT_TOTALS_SQL),
    "payment_type_counts": (jobs.payment_type_counts, payments.PAYMENT_TYPE_COUNTS_SQL),
    "dominant_payment_type": (jobs.dominant_payment_type, payments.DOMINANT_PAYMENT_TYPE_SQL),
    "payment_profile": (jobs.payment_profile, payments.PAYMENT_PROFILE_SQL),
    "order_payment_sum": (jobs.order_payment_sum, payments.ORDER_PAYMENT_SUM_SQL),
    "labelled_rows": (jobs.labelled_rows, features.MODEL_FRAME_SQL),
    "orders_with_payment": (jobs.orders_with_payment, customers.ORDERS_WITH_PAYMENT_SQL),
    "customer_history": (jobs.customer_history, customers.CUSTOMER_HISTORY_SQL),
    "items_with_products": (jobs.items_with_products, baskets.ITEMS_WITH_PRODUCTS_SQL),
    "item_volume": (jobs.item_volume, baskets.ITEM_VOLUME_SQL),
    "basket_profile": (jobs.basket_profile, baskets.BASKET_PROFILE_SQL),
    "zip_centroids": (jobs.zip_centroids, geo.ZIP_CENTROIDS_SQL),
    "seller_locations": (jobs.seller_locations, geo.SELLER_LOCATIONS_SQL),
    "customer_locations": (jobs.customer_locations, geo.CUSTOMER_LOCATIONS_SQL),
    "item_routes": (jobs.item_routes, geo.ITEM_ROUTES_SQL),
    "route_distances": (jobs.route_distances, geo.ROUTE_DISTANCES_SQL),
    "order_distance": (jobs.order_distance, geo.ORDER_DISTANCE_SQL),
    "zip_category": (jobs.zip_category, customers.ZIP_CATEGORY_SQL),
    "model_frame": (jobs.model_frame, features.MODEL_FRAME_SQL),
    "feature_profile": (jobs.feature_profile, features.FEATURE_PROFILE_SQL),
    "accuracy": (jobs.accuracy, rules.ACCURACY_SQL),
    "precision": (jobs.precision, rules.PRECISION_SQL),
    "recall": (jobs.recall, rules.RECALL_SQL),
    "f1": (jobs.f1, rules.F1_SQL),
    "roc_auc": (jobs.roc_auc, rules.ROC_AUC_SQL),
    "confusion_matrix": (jobs.confusion_matrix, rules.CONFUSION_MATRIX_SQL),
    "classification_report": (jobs.classification_report, rules.CLASSIFICATION_REPORT_SQL),
    "roc_curve": (jobs.roc_curve, rules.ROC_CURVE_SQL),
    "roc_curve_thinned": (jobs.roc_curve_thinned, rules.ROC_CURVE_THINNED_SQL),
    "model_comparison": (jobs.model_comparison, rules.MODEL_COMPARISON_SQL),
    "metrics_csv_sink": (jobs.metrics_csv_sink, rules.MODEL_COMPARISON_SQL),
    "evaluation_table_sink": (jobs.evaluation_table_sink, rules.EVALUATION_TABLE_COUNTS_SQL),
    "delivered_orders_stream": (jobs.delivered_orders_stream, orders.ON_TIME_LABEL_SQL),
    "split_sizes": (jobs.split_sizes, jobs.SPLIT_SIZES_SQL),
    "review_wait_stream": (jobs.review_wait_stream, reviews.REVIEW_WAIT_SQL),
    "late_review_words": (jobs.late_review_words, insights.LATE_REVIEW_WORDS_SQL),
    "review_scores_by_delay": (jobs.review_scores_by_delay, insights.REVIEW_SCORES_BY_DELAY_SQL),
    "on_time_by_category": (jobs.on_time_by_category, insights.ON_TIME_BY_CATEGORY_SQL),
    "seller_lateness": (jobs.seller_lateness, insights.SELLER_LATENESS_SQL),
    "purchase_time_history": (jobs.purchase_time_history, prior.PURCHASE_TIME_HISTORY_SQL),
    "lane_delivery_days": (jobs.lane_delivery_days, lanes.LANE_DELIVERY_DAYS_SQL),
    "promise_backtest": (jobs.promise_backtest, lanes.PROMISE_BACKTEST_SQL),
    "seller_late_streaks": (jobs.seller_late_streaks, lateness.SELLER_LATE_STREAKS_SQL),
    "return_after_late_delivery": (jobs.return_after_late_delivery, lateness.RETURN_AFTER_LATE_DELIVERY_SQL),
    "feature_drift": (jobs.feature_drift, jobs.FEATURE_DRIFT_SQL),
    "impute_median": (jobs.impute_median, jobs.IMPUTE_MEDIAN_SQL),
    "standardize": (jobs.standardize, jobs.STANDARDIZE_SQL),
    "balanced_weights": (jobs.balanced_weights, jobs.BALANCED_WEIGHTS_SQL),
    "impute_constant": (jobs.impute_constant, jobs.IMPUTE_CONSTANT_SQL),
    "one_hot": (jobs.one_hot, jobs.ONE_HOT_SQL),
    "preprocess": (jobs.preprocess, jobs.PREPROCESS_SQL),
    "load_catalog": (jobs.load_catalog, catalog.LOAD_CATALOG_SQL),
    "input_quality_report": (jobs.input_quality_report, quality.INPUT_QUALITY_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("name", ["order_features", "payment_profile", "basket_profile", "item_routes",
                                  "customer_history", "roc_curve_thinned", "model_comparison",
                                  "input_quality_report", "preprocess", "split_sizes",
                                  "review_scores_by_delay", "on_time_by_category", "seller_lateness",
                                  "review_wait_stream", "late_review_words",
                                  "purchase_time_history", "lane_delivery_days", "feature_drift",
                                  "promise_backtest", "seller_late_streaks", "return_after_late_delivery"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), sql, odd)
