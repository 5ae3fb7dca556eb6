"""The rating model learns from text: held-out accuracy beats the majority class."""

import datetime as dt

from cartwheel.plans.model import held_out_accuracy, score_reviews, train_rating_model

# Made-up review comments whose wording follows the rating.
WORDS = {
    1: ["awful", "broke", "refund", "terrible"],
    2: ["poor", "disappointing", "meh", "thin"],
    3: ["okay", "average", "fine", "decent"],
    4: ["good", "nice", "pleasant", "solid"],
    5: ["amazing", "perfect", "love", "wonderful"],
}


def test_held_out_accuracy_beats_majority(spark):
    rows = []
    for i in range(1500):
        rating = 5 if i % 3 == 0 else 1 + i % 5
        w = WORDS[rating]
        comment = f"{w[i % 4]} product, {w[(i + 1) % 4]} texture number {i % 17}"
        rows.append((f"u{i}@example.test", f"SKU-{i % 40}", rating, comment, dt.datetime(2024, 2, 1, 2, 0)))
    rows.append(("x@example.test", "SKU-1", None, "no rating", dt.datetime(2024, 2, 1, 2, 0)))
    rows.append(("y@example.test", "SKU-1", 4, "   ", dt.datetime(2024, 2, 1, 2, 0)))
    reviews = spark.createDataFrame(
        rows, "email string, sku string, rating int, comment string, extracted_at timestamp_ntz")
    scored = score_reviews(train_rating_model(reviews), reviews)
    assert scored.count() == 1500
    test = scored.filter("split = 'test'")
    majority = test.groupBy("rating").count().agg({"count": "max"}).first()[0] / test.count()
    assert held_out_accuracy(scored) > max(0.9, majority)
