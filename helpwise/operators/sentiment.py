"""Lexicon sentiment with valence rules, computed row-locally.

The scorer follows the rule set of Hutto and Gilbert's valence-aware
sentiment analysis (ICWSM 2014) with strengths taken from a (token, valence,
kind) table:

* ``valence`` tokens carry a signed valence;
* a ``booster`` among the three preceding tokens adds its scale (damped by
  distance) in the direction of the valence;
* a ``negation`` among the three preceding tokens multiplies by its factor (the nearest one counts);
* a word written in capitals inside mixed-case text is emphasised;
* a ``contrast`` word damps what comes before it and strengthens what comes
  after it by its weight;
* exclamation marks (up to four) push the sum away from zero.

The sum is squashed to [-1, 1] as ``s / sqrt(s^2 + alpha)``.  Positive,
negative and neutral shares follow the same scheme.  All of it is array
lambdas over one row's tokens, so there is no explode, join or shuffle; the
lexicon travels as a map literal, after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INLINE_ROWS = 10_000
KINDS = ("valence", "booster", "negation", "contrast")
CAPS_EMPHASIS = 0.733
EXCLAMATION_EMPHASIS = 0.292
ALPHA = 15.0


def _map(entries: dict[str, float]) -> Column:
    if not entries:
        return F.create_map().cast("map<string,double>")
    return F.create_map(*[x for k, v in entries.items() for x in (F.lit(k), F.lit(float(v)))])


def tokens(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}'_]+"), lambda t: t != "")


def entries_by_token(lexicon: DataFrame) -> DataFrame:
    """One row per lower-case token and kind; of repeated entries the highest value counts."""
    return (lexicon.where(F.col("kind").isin(*KINDS)).groupBy(F.lower("token").alias("token"), "kind")
            .agg(F.max("valence").cast("double").alias("valence")).where("token is not null and valence is not null"))


def own_strengths(df: DataFrame, text_col: str, entries: DataFrame) -> DataFrame:
    """Add a map column ``_<kind>`` per kind with the strengths of the row's own words.

    Texts are matched by digest, so equal texts share one set of maps and only
    the words found in the lexicon are grouped.
    """
    key = F.sha2(F.col(text_col), 256)
    words = df.select(key.alias("_key"), F.explode(F.array_distinct(F.transform(tokens(F.col(text_col)), F.lower))).alias("token"))
    found = words.join(entries, "token").groupBy("_key").agg(*[
        F.map_from_entries(F.collect_set(F.when(F.col("kind") == k, F.struct("token", "valence")))).alias(f"_{k}") for k in KINDS])
    joined = df.withColumn("_key", key).join(found, "_key", "left").drop("_key")
    return joined.withColumns({f"_{k}": F.coalesce(f"_{k}", _map({})) for k in KINDS})


def score_sentiment(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Add compound in [-1, 1] and pos/neu/neg shares from a (token, valence, kind) lexicon of any size."""
    entries = entries_by_token(lexicon)
    few = entries.limit(INLINE_ROWS + 1).collect()
    if not few:
        raise ValueError("the sentiment lexicon is empty")
    if len(few) > INLINE_ROWS:
        return add_sentiment(own_strengths(df, text_col, entries), text_col, {k: F.col(f"_{k}") for k in KINDS}).drop(*[f"_{k}" for k in KINDS])
    return add_sentiment(df, text_col, {k: {r["token"]: r["valence"] for r in few if r["kind"] == k} for k in KINDS})


def add_sentiment(df: DataFrame, text_col: str, strengths: dict[str, Column | dict[str, float]]) -> DataFrame:
    """Add compound in [-1, 1] and pos/neu/neg shares; blank or NULL text gives 0, 0, 1, 0.

    `strengths` holds a map from token to value, as a column or a dict, for each
    of KINDS that has tokens.  Each is looked up once per token into an array
    column; the position rules then only index those arrays.
    """
    given = [strengths.get(k, {}) for k in KINDS]
    val, boost, neg, con = (_map(x) if isinstance(x, dict) else x for x in given)
    raw = F.coalesce(F.col(text_col), F.lit(""))
    d = df.withColumn("_raw", raw)
    d = d.withColumn("_toks", tokens(F.col("_raw")))
    d = d.withColumn("_low", F.transform("_toks", lambda t: F.lower(t)))
    d = d.withColumn("_val", F.transform("_low", lambda t: F.try_element_at(val, t)))
    d = d.withColumn("_bst", F.transform("_low", lambda t: F.coalesce(F.try_element_at(boost, t), F.lit(0.0))))
    d = d.withColumn("_neg", F.transform("_low", lambda t: F.try_element_at(neg, t)))
    d = d.withColumn("_cpos", F.array_position(F.transform("_low", lambda t: F.map_contains_key(con, t)), True))
    d = d.withColumn("_cw", F.try_element_at(con, F.get("_low", (F.col("_cpos") - 1).cast("int"))))
    d = d.withColumn("_caps", F.transform("_toks", lambda t: (t == F.upper(t)) & (t != F.lower(t))))
    d = d.withColumn("_mixed", F.col("_raw") != F.upper(F.col("_raw")))

    def word_value(base, i):
        sign = F.signum(base)
        caps = F.when(F.col("_mixed") & F.element_at("_caps", i + 1), sign * F.lit(CAPS_EMPHASIS)).otherwise(F.lit(0.0))
        boosts = F.lit(0.0)
        factor = F.lit(None).cast("double")
        for j in (1, 2, 3):
            ok = i >= j
            b = F.when(ok, F.element_at("_bst", F.greatest(i + 1 - j, F.lit(1)))).otherwise(F.lit(0.0))
            boosts = boosts + sign * b * F.lit(1.0 - 0.05 * (j - 1))
            factor = F.coalesce(factor, F.when(ok, F.element_at("_neg", F.greatest(i + 1 - j, F.lit(1)))))
        v = base + caps + boosts
        v = v * F.coalesce(factor, F.lit(1.0))
        pos = i + 1
        c = F.col("_cpos")
        return (F.when(c == 0, v).when(pos < c, v * (F.lit(1.0) - F.col("_cw")))
                .when(pos > c, v * (F.lit(1.0) + F.col("_cw"))).otherwise(v))

    d = d.withColumn("_vals", F.transform("_val", word_value))
    d = d.withColumn("_present", F.filter("_vals", lambda v: v.isNotNull()))
    s0 = F.aggregate("_present", F.lit(0.0), lambda acc, v: acc + v)
    bangs = F.least(F.regexp_count(F.col("_raw"), F.lit("!")), F.lit(4)).cast("double")
    d = d.withColumn("_s", s0 + F.signum(s0) * bangs * F.lit(EXCLAMATION_EMPHASIS))
    pos_sum = F.aggregate(F.filter("_present", lambda v: v > 0), F.lit(0.0), lambda a, v: a + v + 1)
    neg_sum = F.aggregate(F.filter("_present", lambda v: v < 0), F.lit(0.0), lambda a, v: a - v + 1)
    neutral = (F.size("_vals") - F.size(F.filter("_present", lambda v: v != 0))).cast("double")
    d = d.withColumn("_p", pos_sum).withColumn("_n", neg_sum).withColumn("_u", neutral)
    total = F.col("_p") + F.col("_n") + F.col("_u")
    blank = (F.size("_toks") == 0) | (total == 0)
    s = F.col("_s")
    d = d.select("*",
                 F.when(F.size("_toks") == 0, F.lit(0.0)).otherwise(s / F.sqrt(s * s + F.lit(ALPHA))).alias("compound"),
                 F.when(blank, F.lit(0.0)).otherwise(F.col("_p") / total).alias("pos"),
                 F.when(blank, F.lit(1.0)).otherwise(F.col("_u") / total).alias("neu"),
                 F.when(blank, F.lit(0.0)).otherwise(F.col("_n") / total).alias("neg"))
    return d.drop("_raw", "_toks", "_low", "_val", "_bst", "_neg", "_cpos", "_cw", "_caps", "_mixed", "_vals", "_present",
                  "_s", "_p", "_n", "_u")


def sentiment_label(compound: Column) -> Column:
    return (F.when(compound >= 0.05, "positive").when(compound <= -0.05, "negative").otherwise("neutral"))


def agreement_columns(compound: Column, rating: Column) -> dict[str, Column]:
    strength = F.abs(compound)
    aligned = ((compound > 0.05) & (rating >= 4)) | ((compound < -0.05) & (rating <= 2))
    return {
        "sentiment_label": sentiment_label(compound),
        "sentiment_strength": strength,
        "is_polarized": F.when(strength >= 0.5, 1).otherwise(0).cast("int"),
        "sentiment_rating_alignment": F.when(F.coalesce(aligned, F.lit(False)), 1).otherwise(0).cast("int"),
        "sentiment_rating_gap": F.abs(F.lit(2.0) * compound + F.lit(3.0) - rating),
    }


def dominant_sentiment(pos: Column, neu: Column, neg: Column) -> Column:
    return (F.when((pos > neg) & (pos > neu), "Positive").when((neg > pos) & (neg > neu), "Negative")
            .otherwise("Neutral"))
