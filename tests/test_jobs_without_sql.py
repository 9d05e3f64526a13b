"""Jobs whose result has no SQL statement, checked on the real tables by their laws."""

from pyspark.sql import functions as F

from parcelwise import jobs
from parcelwise.operators import splits
from parcelwise.plans.features import NUMERIC_FEATURES


def test_approx_median_rank_bound(spark, sf01):
    approx = {r["feature"]: r["median_approx"] for r in jobs.impute_median_approx(spark, sf01).collect()}
    fit, _ = jobs._fit_and_apply(spark, sf01)
    rows = fit.select(*NUMERIC_FEATURES).collect()
    assert set(approx) == {c for c in NUMERIC_FEATURES if any(r[c] is not None for r in rows)}
    for c, got in approx.items():
        vals = sorted(float(r[c]) for r in rows if r[c] is not None)
        m = len(vals)
        positions = [i + 1 for i, v in enumerate(vals) if v == got]
        assert positions, (c, got)
        assert min(abs(p - m / 2) for p in positions) <= 0.001 * m + 1, c


def test_folds_and_subsets_on_real_rows(spark, sf01):
    folds = jobs.stratified_folds(spark, sf01)
    train = jobs.stratified_split(spark, sf01).where("split = 'train'")
    assert sorted(r[0] for r in folds.select("order_id").collect()) == sorted(
        r[0] for r in train.select("order_id").collect())
    counts = splits.class_counts(train, "on_time")
    labels = sorted([0] * counts[0] + [1] * counts[1])
    want = {}
    for p, y in enumerate(labels):
        want[(p % 5, y)] = want.get((p % 5, y), 0) + 1
    got = {(r["fold"], r["on_time"]): r["count"] for r in folds.groupBy("fold", "on_time").count().collect()}
    assert got == want
    sizes = splits.learning_curve_sizes(sum(counts.values()))
    subs = jobs.nested_training_subsets(spark, sf01)
    per = {(r["fold"], r["train_size"]): r["count"] for r in subs.groupBy("fold", "train_size").count().collect()}
    n_train = sum(counts.values())
    fold_n = splits.fold_sizes(n_train)
    for f in range(5):
        for s in sizes:
            assert per[(f, s)] == min(s, n_train - fold_n[f])


def test_logistic_regression_on_real_rows(spark, sf001):
    preds = jobs.logistic_regression(spark, sf001)
    test = jobs.stratified_split(spark, sf001).where("split = 'test'")
    assert sorted(r[0] for r in preds.select("order_id").collect()) == sorted(
        r[0] for r in test.select("order_id").collect())
    bad = preds.where((F.col("score") < 0) | (F.col("score") > 1) |
                      (F.col("prediction") != (F.col("score") > 0.5).cast("int")))
    assert bad.count() == 0
    again = jobs.logistic_regression(spark, sf001)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, preds.collect()))
