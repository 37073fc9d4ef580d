"""Jobs run on the small tables with NULLs, repeated rows and repeated keys."""

import pytest

from helpwise.plans import catalog, reviews, scores


def test_row_counts_kept(spark, odd_dir):
    raw = reviews.reviews(spark, odd_dir).count()
    assert reviews.read_review_records(spark, odd_dir).count() == raw
    assert catalog.review_fact(spark, odd_dir).count() == raw
