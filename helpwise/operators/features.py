"""Row-level review features: length, calendar, completeness, interactions, signals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import flag, safe_div
from ..functions.text import clean_words, space_tokens, token_count, whitespace_pieces, wordlist_columns, wordlist_counts


def basic_columns(text: Column, rating: Column, long_threshold: int = 100) -> dict[str, Column]:
    n = whitespace_pieces(text)
    return {
        "review_length": n,
        "review_length_log": F.log1p(n.cast("double")),
        "is_long_review": flag(n > long_threshold),
        "rating_deviation": F.abs(rating - F.lit(3.0)),
    }


def add_wordlist_columns(df: DataFrame, text: str) -> DataFrame:
    """Add the word-list columns of `text`.

    The cleaned text, its words and their counts are columns before others
    refer to them, so that each is made once a row and not for each place that
    needs it.
    """
    d = df.select("*", clean_words(F.col(text)).alias("_cleaned"))
    d = d.select("*", space_tokens(F.col("_cleaned")).alias("_tokens"))
    d = d.select("*", token_count(F.col("_cleaned"), F.col("_tokens")).alias("_words"),
                 *[c.alias(f"_{n}") for n, c in wordlist_counts(F.col("_tokens")).items()])
    made = wordlist_columns(F.col(text), cleaned=F.col("_cleaned"), words=F.col("_words"),
                            counts={n: F.col(f"_{n}") for n in ("pos", "neg")})
    return d.select(*df.columns, *[c.alias(n) for n, c in made.items()])


def temporal_columns(ts: Column) -> dict[str, Column]:
    """Calendar fields of a UTC timestamp; Sunday is day 1."""
    dow = F.dayofweek(ts)
    hour = F.hour(ts)
    return {
        "day_of_week": dow.cast("int"),
        "hour_of_day": hour.cast("int"),
        "quarter": F.quarter(ts).cast("int"),
        "is_weekend": flag(dow.isin(1, 7)),
        "is_peak_hour": flag((hour >= 9) & (hour <= 17)),
        "is_holiday_season": flag(F.month(ts).isin(11, 12)),
        "days_since_epoch": F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("int"),
    }


def completeness_columns(price: Column, avg_rating: Column, rating_count: Column) -> dict[str, Column]:
    has_price = F.coalesce(price > 0, F.lit(False))
    has_rating = F.coalesce(avg_rating.isNotNull() & (rating_count > 0), F.lit(False))
    return {
        "has_price": flag(has_price),
        "has_product_rating": flag(has_rating),
        "has_metadata": flag(has_price & has_rating),
        "price_log": F.when(has_price, F.log1p(price)).otherwise(F.lit(0.0)),
    }


def interaction_columns(rating: Column, length: Column, user_count: Column, product_count: Column,
                        deviation: Column, sentiment: Column, price: Column, user_consistency: Column,
                        user_helpful_ratio: Column) -> dict[str, Column]:
    return {
        "rating_x_length": rating * length,
        "user_product_activity": (user_count * product_count).cast("double"),
        "deviation_x_sentiment": deviation * sentiment,
        "price_x_rating": F.when(price > 0, price * rating).otherwise(F.lit(0.0)),
        "user_experience_score": F.lit(0.4) * user_count / F.lit(10.0) + F.lit(0.3) * user_consistency
        + F.lit(0.3) * user_helpful_ratio,
    }


def signal_columns(length: Column, rating: Column, pos: Column, neg: Column) -> dict[str, Column]:
    return {
        "is_very_long_review": flag(length > 200),
        "is_critical_review": flag(rating <= 2),
        "is_too_positive": flag(pos > 0.4),
        "sentiment_balance": F.abs(pos - neg),
        "length_sentiment_interaction": length * neg,
    }


def price_tiers(df: DataFrame, price_col: str = "price", accuracy: int = 10000) -> tuple[float | None, float | None]:
    """Approximate one-third and two-thirds price quantiles (bounded sketch, one aggregate)."""
    row = df.agg(F.percentile_approx(price_col, [0.33, 0.67], accuracy).alias("q")).first()
    q = row["q"] or [None, None]
    return q[0], q[1]


def apply_price_tier(df: DataFrame, q33: float | None, q67: float | None, price_col: str = "price") -> DataFrame:
    p = F.col(price_col)
    tier = (F.when(p.isNull(), F.lit(None)).when(p < F.lit(q33), 0).when(p < F.lit(q67), 1).otherwise(2))
    return df.withColumn("price_tier", tier.cast("int"))
