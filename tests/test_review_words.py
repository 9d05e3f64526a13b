"""Words of review messages, compared with a count by hand."""

from datetime import datetime

from parcelwise.operators.insights import late_review_words
from parcelwise.sources.schemas import SCHEMAS


def test_words_count_once_a_review_whatever_their_form(spark):
    # orders and messages are made up for the test
    day = datetime(2021, 3, 1)
    orders = [(oid, "c", "delivered", day, None, None, came, day) for oid, came in
              [("late", datetime(2021, 3, 9)), ("late", datetime(2021, 3, 9)), ("good", day), ("open", None)]]
    texts = [("r1", "late", "Atrasou, ATRASOU! n\u00e3o2veio"), ("r1", "good", "Atrasou, ATRASOU! n\u00e3o2veio"), ("r2", "late", "na\u0303o :("),
             ("r3", "late", "123"), ("r4", "good", None), ("r5", "open", "nada"), ("r6", "late", "")]
    reviews = [(rid, oid, 1, None, text, day, day) for rid, oid, text in texts]
    reviews += reviews[:1]
    got = late_review_words(spark.createDataFrame(orders, SCHEMAS["store_orders"]), spark.createDataFrame(reviews, SCHEMAS["order_reviews"]))
    odds = {1: (1.5 / 3.5) / (1.5 / 0.5), 2: (2.5 / 2.5) / (1.5 / 0.5)}
    assert {r["word"]: (r["n_late"], r["n_on_time"], round(r["odds_ratio"], 9)) for r in got.collect()} == {
        "atrasou": (1, 1, round(odds[1], 9)), "veio": (1, 1, round(odds[1], 9)), "n\u00e3o": (2, 1, round(odds[2], 9)),
    }
