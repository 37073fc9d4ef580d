"""Jobs using lexicon sentiment: scores, labels and agreement, rates, signal and interaction features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import whitespace_pieces
from ..operators import features as feat
from ..operators import labels, profiles, reports
from ..operators.sentiment import agreement_columns, dominant_sentiment, score_sentiment
from ..sources.tables import read_table
from .reviews import KEYS, reviews


def scored_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_sentiment(reviews(spark, tables_dir), "text", read_table(spark, tables_dir, "sentiment_lexicon"))


def lexicon_sentiment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound score and positive/neutral/negative shares per review."""
    return scored_reviews(spark, tables_dir).select(*KEYS, "compound", "pos", "neu", "neg")


def sentiment_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment label, strength, polarisation, and agreement and gap with the star rating."""
    df = scored_reviews(spark, tables_dir)
    cols = agreement_columns(F.col("compound"), F.col("rating"))
    return df.select(*KEYS, "rating", "compound", *[c.alias(n) for n, c in cols.items()])


def dominant_sentiment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Helpful rate by dominant sentiment share and by compound-score bucket."""
    df = scored_reviews(spark, tables_dir)
    c = F.col("compound")
    bucket = (F.when(c < -0.5, "< -0.5").when(c < 0, "-0.5-0").when(c == 0, "0").when(c < 0.5, "0-0.5")
              .otherwise(">= 0.5"))
    out = reports.label_rates(df, {"dominant": dominant_sentiment(F.col("pos"), F.col("neu"), F.col("neg")),
                                   "compound_bucket": bucket}, labels.helpful_label(F.col("helpful_vote")))
    return out.select("dimension", "value", "total", "positives", "rate")


def signal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Very long and critical reviews, too-positive text, sentiment balance, length times negativity."""
    df = scored_reviews(spark, tables_dir)
    length = whitespace_pieces(F.col("text"))
    cols = feat.signal_columns(length, F.col("rating"), F.col("pos"), F.col("neg"))
    return df.select(*KEYS, *[c.alias(n) for n, c in cols.items()])


def interaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating x length, user x product activity, deviation x sentiment, price x rating, experience score."""
    from .catalog import imputed_products

    df = scored_reviews(spark, tables_dir).withColumn("is_helpful", labels.helpful_label(F.col("helpful_vote")))
    df = df.withColumn("review_length", whitespace_pieces(F.col("text")))
    users = profiles.entity_profile(df, "user_id", F.col("rating"), F.col("review_length"), "user")
    prods = df.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("product_review_count"))
    price = imputed_products(spark, tables_dir).select(F.col("product_id").alias("parent_asin"), "price")
    df = profiles.leave_one_out_rate(df, "user_id", "is_helpful", "user_helpful_ratio")
    df = df.join(users, "user_id", "left").join(prods, "parent_asin", "left").join(price, "parent_asin", "left")
    cols = feat.interaction_columns(F.col("rating"), F.col("review_length"), F.col("user_review_count"),
                                    F.col("product_review_count"), F.abs(F.col("rating") - 3), F.col("compound"),
                                    F.col("price"), F.col("user_consistency"), F.col("user_helpful_ratio"))
    return df.select(*KEYS, *[c.alias(n) for n, c in cols.items()])
