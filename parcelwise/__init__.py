"""parcelwise: on-time delivery analytics for a marketplace, built on Spark.

The package turns raw order, item, payment, product, seller, customer and
geolocation tables into one labelled feature row per delivered order, prepares
those features, makes reproducible class-stratified splits, trains
logistic-regression, random-forest and gradient-boosted classifiers that
predict whether an order arrives on time, and reports metrics, ROC curves,
cross-validation scores and learning curves as tables.

Everything is a lazy DataFrame plan or an MLlib estimator; nothing row-level
is collected to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
