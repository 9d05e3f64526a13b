"""Input checks: exact copies, key rules, orphan references and impossible times.

Every check is one aggregation (anti-joins for references), all unioned into
one result, so the report is a single distributed job over the raw tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.sources.schemas import SCHEMAS, TABLES

#: Tables whose first column is their key.
KEY_RULE_TABLES = ("store_orders", "customers", "products", "sellers", "category_names")

#: (child table, child column, parent table, parent column).
REFERENCES = (
    ("store_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "store_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "store_orders", "order_id"),
    ("order_reviews", "order_id", "store_orders", "order_id"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("products", "product_category_name", "category_names", "product_category_name"),
)

LATER_THAN_PURCHASE = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")


def _as_rules(one_row: DataFrame, table: str, rules: list[str]) -> DataFrame:
    """Turn a one-row frame with a column per rule into (table_name, rule, n_violations) rows."""
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return one_row.select(F.expr(f"stack({len(rules)}, {pairs}) AS (rule, n_violations)")).select(
        F.lit(table).alias("table_name"), "rule", F.coalesce(F.col("n_violations"), F.lit(0)).cast("bigint").alias("n_violations")
    )


def _parent_keys(tables: Mapping[str, DataFrame], parent: str, column: str) -> DataFrame:
    return tables[parent].select(F.col(column).alias("_k")).where(F.col("_k").isNotNull()).distinct()


def _table_rules(tables: Mapping[str, DataFrame], t: str) -> list[DataFrame]:
    table = tables[t]
    grouped = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_copies"))
    flagged, counts, names = grouped, [F.sum(F.col("_copies") - 1).alias("exact_copy")], ["exact_copy"]
    for child, col, parent, pcol in REFERENCES:
        if child != t:
            continue
        flag = f"_known_{col}"
        keys = _parent_keys(tables, parent, pcol).withColumn(flag, F.lit(True))
        flagged = flagged.join(keys, flagged[col] == keys["_k"], "left").drop("_k")
        name = f"orphan_{col}"
        counts.append(F.count_if(F.col(col).isNotNull() & F.col(flag).isNull()).alias(name))
        names.append(name)
    if t == "store_orders":
        purchase = F.col("order_purchase_timestamp")
        early = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < purchase, F.lit(False)) for c in LATER_THAN_PURCHASE])
        counts.append(F.count_if(early).alias("time_before_purchase"))
        names.append("time_before_purchase")
    out = [_as_rules(flagged.agg(*counts), t, names)]
    if t in KEY_RULE_TABLES:
        key = SCHEMAS[t].fields[0].name
        per_key = grouped.groupBy(key).agg(F.count_if(F.col("_copies") >= 1).alias("k"))
        key_counts = per_key.agg(
            F.sum(F.when(F.col(key).isNull(), F.col("k"))).alias("null_key"),
            F.sum(F.when(F.col(key).isNotNull() & (F.col("k") > 1), F.col("k"))).alias("repeated_key"),
        )
        out.append(_as_rules(key_counts, t, ["null_key", "repeated_key"]))
    return out


def input_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table_name, rule) with the number of violating rows, 0 when clean.

    Each table is grouped once by all of its columns: a group's size counts
    a row's exact copies, and the groups are the distinct rows the other
    rules read.  Orphan references are flagged by left joins against the
    parents' distinct keys and counted in the same aggregate as the copies;
    the key rules count distinct rows per key over the same grouping, so
    every rule on a table shares that table's one all-column shuffle.
    """
    parts = [part for t in TABLES for part in _table_rules(tables, t)]
    return reduce(DataFrame.unionByName, parts)


def _quality_sql() -> str:
    parts = []
    for t in TABLES:
        cols = ", ".join(f.name for f in SCHEMAS[t].fields)
        parts.append(f"SELECT '{t}' AS table_name, 'exact_copy' AS rule, "
                     f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {t}) d) "
                     f"AS n_violations")
    for t in KEY_RULE_TABLES:
        key = SCHEMAS[t].fields[0].name
        cols = ", ".join(f.name for f in SCHEMAS[t].fields)
        d = f"(SELECT DISTINCT {cols} FROM {t})"
        parts.append(f"SELECT '{t}', 'null_key', (SELECT count(*) FROM {d} d WHERE {key} IS NULL)")
        parts.append(f"SELECT '{t}', 'repeated_key', (SELECT coalesce(sum(k), 0) FROM (SELECT {key}, count(*) AS k "
                     f"FROM {d} d WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1) r)")
    for child, col, parent, pcol in REFERENCES:
        cols = ", ".join(f.name for f in SCHEMAS[child].fields)
        parts.append(f"SELECT '{child}', 'orphan_{col}', (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {child}) d "
                     f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL))")
    cond = " OR ".join(f"coalesce({c} < order_purchase_timestamp, false)" for c in LATER_THAN_PURCHASE)
    parts.append(f"SELECT 'store_orders', 'time_before_purchase', (SELECT count(*) FROM "
                 f"(SELECT DISTINCT * FROM store_orders) d WHERE {cond})")
    body = "\nUNION ALL ".join(parts)
    return f"SELECT table_name, rule, CAST(n_violations AS BIGINT) AS n_violations FROM (\n{body}\n) q"


INPUT_QUALITY_REPORT_SQL = _quality_sql()
