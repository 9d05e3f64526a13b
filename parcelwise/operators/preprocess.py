"""Feature preparation: median imputation, scaling, constant fill, one-hot and class weights.

Every statistic is learned from the fit rows only and then applied to any
rows.  Fitting runs as a few aggregations; only per-feature numbers and the
category lists (bounded by the categories' cardinality) reach the driver.

* Medians are exact and distributed: approximate quantiles tell between which
  values a median lies, and only the few values there are shuffled and ranked;
  the others are counted where they are.  The middle value (or the mean of the
  two middle values) is picked per feature.
* Scaling centres on the mean of the filled values and divides by their
  population standard deviation, 1 when that is 0.
* Categorical gaps become ``'missing'``; categories are sorted ascending and an
  unseen value encodes as all zeros.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.operators.ranking import running_totals

MISSING = "missing"


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(feature, value) rows of the non-null values of ``cols``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


#: Quantiles between which medians are looked for, and the accuracy with which they are found.
NEAR_MEDIAN = (0.498, 0.502)
NEAR_ACCURACY = 1000


def exact_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column with a non-null value: ``feature, median`` (exact).

    The median is the middle value, or the mean of the two middle values for
    an even count; repeated values all count.
    """
    near = [F.percentile_approx(F.col(c).cast("double"), list(NEAR_MEDIAN), NEAR_ACCURACY) for c in cols]
    bounds = {c: cuts for c, cuts in zip(cols, df.agg(F.array(*near)).first()[0]) if cuts}
    found = {r["feature"]: r["median"] for r in _medians_between(df, bounds).collect()} if bounds else {}
    medians = df.sparkSession.createDataFrame(
        [(c, found[c]) for c in bounds if found.get(c) is not None], "feature string, median double"
    )
    missed = [c for c in bounds if found.get(c) is None]
    return medians.unionByName(_medians_of_all(df, missed)) if missed else medians


def _middle_values(ranked: DataFrame) -> DataFrame:
    """The median per feature of values that occur ``n`` times, after ``n_before`` smaller ones, among ``m``."""
    lo = F.floor((F.col("m") + 1) / 2)
    hi = F.floor(F.col("m") / 2) + 1

    def holds(k):
        return (F.col("n_before") < k) & (k <= F.col("n_before") + F.col("n"))

    picked = ranked.where(holds(lo) | holds(hi)).groupBy("feature").agg(
        F.max(F.when(holds(lo), F.col("value"))).alias("_lo"),
        F.max(F.when(holds(hi), F.col("value"))).alias("_hi"),
    )
    return picked.select("feature", ((F.col("_lo") + F.col("_hi")) / 2.0).alias("median"))


def _medians_between(df: DataFrame, bounds: dict[str, Sequence[float]]) -> DataFrame:
    """Exact medians of the columns; null for one that does not lie between its two bounds."""
    limits = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"), F.lit(low).alias("low"), F.lit(high).alias("high"))
        for c, (low, high) in bounds.items()
    ])
    place = F.when(F.col("value") < F.col("low"), -1).when(F.col("value") > F.col("high"), 1).otherwise(0)
    places = df.select(F.inline(limits)).where(F.col("value").isNotNull()).withColumn("place", place)
    counts = places.groupBy("feature", "place", F.when(F.col("place") == 0, F.col("value")).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    feature = Window.partitionBy("feature")
    earlier = feature.orderBy("place", "value").rowsBetween(Window.unboundedPreceding, -1)
    return _middle_values(counts.select(
        "feature", "value", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"), F.sum("n").over(feature).alias("m")
    ))


def _medians_of_all(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact medians from the ranks of all values, which are spread over range buckets."""
    counts = _long_values(df, cols).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("feature").agg(F.sum("n").alias("m"))
    return _middle_values(running_totals(counts, "value", ["n"], by=["feature"]).join(F.broadcast(sizes), "feature"))


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """One row per column with a non-null value: ``feature, median_approx``.

    ``percentile_approx`` keeps a bounded sketch per feature; the answer is an
    observed value whose rank is within about m / accuracy of the middle.
    """
    long = _long_values(df, cols)
    return long.groupBy("feature").agg(F.percentile_approx("value", 0.5, accuracy).alias("median_approx"))


def scaling_stats(df: DataFrame, medians: dict[str, float]) -> dict[str, tuple[float, float, float]]:
    """Per feature: (mean, population std, scale) of the values filled with their median."""
    if not medians:
        return {}
    aggs = []
    for i, (c, med) in enumerate(medians.items()):
        filled = F.coalesce(F.col(c).cast("double"), F.lit(float(med)))
        aggs += [F.avg(filled).alias(f"m{i}"), F.stddev_pop(filled).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(medians):
        mean, std = float(row[f"m{i}"]), float(row[f"s{i}"] or 0.0)
        out[c] = (mean, std, std if std != 0.0 else 1.0)
    return out


class MedianScaler(Estimator):
    """Fill numeric gaps with the fit median, then centre and scale (population deviation).

    Columns with no non-null fit value are dropped from the output.
    """

    def __init__(self, inputCols: Sequence[str], suffix: str = "_scaled", exact: bool = True):
        super().__init__()
        self.inputCols = list(inputCols)
        self.suffix = suffix
        self.exact = exact

    def _fit(self, dataset: DataFrame) -> "MedianScalerModel":
        medians_df = (exact_medians if self.exact else approx_medians)(dataset, self.inputCols)
        value_col = "median" if self.exact else "median_approx"
        found = {r["feature"]: float(r[value_col]) for r in medians_df.collect()}
        medians = {c: found[c] for c in self.inputCols if c in found}
        stats = scaling_stats(dataset, medians)
        return MedianScalerModel(medians, stats, self.suffix)


class MedianScalerModel(Model):
    def __init__(self, medians: dict[str, float], stats: dict[str, tuple[float, float, float]], suffix: str):
        super().__init__()
        self.medians = medians
        self.stats = stats
        self.suffix = suffix

    @property
    def outputCols(self) -> list[str]:
        return [c + self.suffix for c in self.medians]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = {}
        for c, med in self.medians.items():
            mean, _, scale = self.stats[c]
            filled = F.coalesce(F.col(c).cast("double"), F.lit(med))
            cols[c + self.suffix] = (filled - F.lit(mean)) / F.lit(scale)
        return dataset.withColumns(cols) if cols else dataset

    def as_sql(self) -> SQLTransformer:
        """The same stage as a statement with the fitted numbers in it, which Spark can store."""
        filled = [
            f"(coalesce(CAST(`{c}` AS DOUBLE), {med!r}D) - {self.stats[c][0]!r}D) / {self.stats[c][2]!r}D AS `{c}{self.suffix}`"
            for c, med in self.medians.items()
        ]
        return SQLTransformer(statement=f"SELECT {', '.join(['*', *filled])} FROM __THIS__")


def fill_missing_sql(cols: Sequence[str], suffix: str = "_filled") -> str:
    fills = ", ".join(f"coalesce(`{c}`, '{MISSING}') AS `{c}{suffix}`" for c in cols)
    return f"SELECT *, {fills} FROM __THIS__"


@dataclass(frozen=True)
class FeatureLayout:
    """Column names used inside the preprocessing pipeline."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    features_col: str = "features"

    def filled(self, c: str) -> str:
        return f"{c}_filled"

    def index(self, c: str) -> str:
        return f"{c}_idx"

    def onehot(self, c: str) -> str:
        return f"{c}_ohe"


def preprocessing_stages(layout: FeatureLayout, exact_median: bool = True) -> list:
    """Pipeline stages: numerics -> median fill + scaling; categoricals -> fill, index, one-hot; assemble."""
    cats = list(layout.categorical)
    return [
        MedianScaler(layout.numeric, exact=exact_median),
        SQLTransformer(statement=fill_missing_sql(cats)),
        StringIndexer(
            inputCols=[layout.filled(c) for c in cats],
            outputCols=[layout.index(c) for c in cats],
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        OneHotEncoder(
            inputCols=[layout.index(c) for c in cats],
            outputCols=[layout.onehot(c) for c in cats],
            dropLast=True,
        ),
    ]


class FeatureAssembler(Estimator):
    """Assemble the kept scaled numerics and the one-hot blocks into one vector.

    The set of kept numeric columns is only known after the scaler is fitted,
    so the assembler is configured at fit time from the upstream model.
    """

    def __init__(self, layout: FeatureLayout):
        super().__init__()
        self.layout = layout

    def _fit(self, dataset: DataFrame) -> VectorAssembler:
        scaled = [c + "_scaled" for c in self.layout.numeric if (c + "_scaled") in dataset.columns]
        inputs = scaled + [self.layout.onehot(c) for c in self.layout.categorical]
        return VectorAssembler(inputCols=inputs, outputCol=self.layout.features_col)


def preprocessor(layout: FeatureLayout, exact_median: bool = True) -> Pipeline:
    """The unfitted preprocessing pipeline producing ``layout.features_col``."""
    return Pipeline(stages=[*preprocessing_stages(layout, exact_median), FeatureAssembler(layout)])


def fitted_parts(model: PipelineModel) -> tuple[MedianScalerModel, object]:
    """The fitted scaler and string indexer of a preprocessing pipeline model."""
    scaler = next(s for s in model.stages if isinstance(s, MedianScalerModel))
    indexer = next(s for s in model.stages if type(s).__name__ == "StringIndexerModel")
    return scaler, indexer


def category_lists(model: PipelineModel) -> list[list[str]]:
    """The sorted fitted categories of each categorical feature."""
    _, indexer = fitted_parts(model)
    return [list(labels) for labels in indexer.labelsArray]


def flatten_features(
    transformed: DataFrame, model: PipelineModel, layout: FeatureLayout, key: str = "order_id"
) -> DataFrame:
    """(key, position, value) rows: every numeric position, and each active one-hot slot with 1.0.

    Built from the scaled columns and category indices directly, so its size
    is proportional to the non-zero entries, however many categories exist.
    """
    scaler, _ = fitted_parts(model)
    kept = list(scaler.medians)
    numeric = F.array(*[F.struct(F.lit(i).alias("position"), F.col(c + "_scaled").alias("value"))
                        for i, c in enumerate(kept)])
    parts = [transformed.select(key, F.inline(numeric))]
    offset = len(kept)
    for c, labels in zip(layout.categorical, category_lists(model)):
        idx = F.col(layout.index(c))
        active = transformed.where(idx < len(labels)).select(
            key, (F.lit(offset) + idx.cast("int")).alias("position"), F.lit(1.0).alias("value")
        )
        parts.append(active)
        offset += len(labels)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(key, F.col("position").cast("int"), F.col("value").cast("double"))


def one_hot_slots(
    transformed: DataFrame, model: PipelineModel, layout: FeatureLayout, key: str = "order_id"
) -> DataFrame:
    """(key, feature, category, slot) per row and categorical feature; null slot when unseen."""
    parts = []
    for c, labels in zip(layout.categorical, category_lists(model)):
        idx = F.col(layout.index(c))
        seen = idx < len(labels)
        parts.append(transformed.select(
            key, F.lit(c).alias("feature"),
            F.when(seen, F.col(layout.filled(c))).alias("category"),
            F.when(seen, idx.cast("int")).alias("slot"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_weights(counts: dict[int, int]) -> dict[int, float]:
    """Balanced weights: n / (classes x n_c); they sum to n over the rows."""
    n, k = sum(counts.values()), len(counts)
    return {c: n / (k * m) for c, m in counts.items()}


def with_class_weights(df: DataFrame, counts: dict[int, int], label: str = "on_time", out: str = "weight") -> DataFrame:
    weights = class_weights(counts)
    lookup = F.create_map(*[x for c, w in weights.items() for x in (F.lit(c), F.lit(float(w)))])
    return df.withColumn(out, F.element_at(lookup, F.col(label)).cast("double"))
