"""Jobs over the raw review table: typing, text, labels, reports, profiles, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import epoch_ms_to_ts, safe_div
from ..functions.text import (clean_ascii, clean_punct, clean_words, text_shape_columns, whitespace_pieces,
                              word_tokens)
from ..operators import features as feat
from ..operators import labels, profiles, quality, reports, sampling
from ..operators.cleaning import normalize_columns as _normalize
from ..session import new_work_dir
from ..sources.tables import read_table, spread_rows, table_path, typed_reviews

KEYS = ["asin", "user_id", "timestamp"]


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_records")


def label_col(df: DataFrame) -> DataFrame:
    return df.withColumn("is_helpful", labels.helpful_label(F.col("helpful_vote")))


# --- typing and normalisation -------------------------------------------------

def read_review_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed review rows: renamed columns, a UTC timestamp, year and month; repeats kept."""
    return typed_reviews(reviews(spark, tables_dir))


READ_REVIEW_RECORDS_SQL = """
select asin as review_id, text as review_text, rating as star_rating, helpful_vote as helpful_votes,
       user_id, parent_asin as product_id, to_timestamp(floor(timestamp / 1000)) as ts,
       cast(year(to_timestamp(floor(timestamp / 1000))) as int) as year,
       cast(month(to_timestamp(floor(timestamp / 1000))) as int) as month
from review_records
"""


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table mapped onto the standard id/text/user/product/rating/price columns."""
    return _normalize(reviews(spark, tables_dir))


NORMALIZE_COLUMNS_SQL = """
select asin as review_id, text as review_text, user_id, parent_asin as product_id,
       cast(rating as double) as star_rating, cast(null as double) as price
from review_records
"""


def define_label(spark: SparkSession, tables_dir: str, threshold: int = 0) -> DataFrame:
    """is_helpful = helpful_vote > threshold (NULL votes give 0)."""
    df = reviews(spark, tables_dir)
    return labels.define_label(df.select(*KEYS, "helpful_vote"), threshold=threshold)


DEFINE_LABEL_SQL = """
select asin, user_id, timestamp, helpful_vote,
       cast(case when helpful_vote > 0 then 1 else 0 end as int) as is_helpful
from review_records
"""


def describe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the stored table in order with Spark type strings, and its row count."""
    df = spark.read.parquet(table_path(tables_dir, "review_records"))
    meta = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                              F.lit(f.dataType.simpleString()).alias("data_type"))
                     for i, f in enumerate(df.schema.fields)])
    return (df.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.inline(meta), "row_count"))


# --- text --------------------------------------------------------------------

def clean_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review text under the ascii, punct and words cleaning profiles."""
    df = reviews(spark, tables_dir)
    t = F.col("text")
    return df.select(*KEYS, "text", clean_ascii(t).alias("ascii"), clean_punct(t).alias("punct"),
                     clean_words(t).alias("words"))


def wordlist_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and word-list sentiment from the words-cleaned text."""
    df = reviews(spark, tables_dir).select(*KEYS, "text")
    return feat.add_wordlist_columns(df, "text").drop("text")


def text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text shape: length, words, sentences, average word length, ! and ? counts, capitals share."""
    df = reviews(spark, tables_dir)
    cols = text_shape_columns(F.col("text"))
    return df.select(*KEYS, *[c.alias(n) for n, c in cols.items()])


def tokenize_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens without the default English stop words, order and repeats kept."""
    from pyspark.ml.feature import StopWordsRemover

    df = reviews(spark, tables_dir).select(*KEYS, word_tokens(F.col("text")).alias("_tok"))
    remover = StopWordsRemover(inputCol="_tok", outputCol="tokens", caseSensitive=False)
    return remover.transform(df).select(*KEYS, "tokens")


def idf_table(docs: DataFrame, terms_col: str, min_df: int = 5) -> DataFrame:
    """Document frequency and ln((N + 1) / (df + 1)) per term; 0 below `min_df`.

    Each document contributes its distinct terms once; document frequency is
    a plain grouped count, so a very common term is combined map-side.
    """
    n_docs = docs.count()
    df_t = (docs.select(F.explode(F.array_distinct(terms_col)).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    idf = F.when(F.col("df") >= min_df, F.ln(F.lit(n_docs + 1.0) / (F.col("df") + 1))).otherwise(F.lit(0.0))
    return df_t.select("term", "df", idf.alias("idf"))


def tfidf_idf_table(spark: SparkSession, tables_dir: str, min_df: int = 5) -> DataFrame:
    """Inverse document frequency of every cleaned term over all review rows."""
    df = reviews(spark, tables_dir)
    terms = F.filter(F.split(clean_words(F.col("text")), " "), lambda t: t != "")
    return idf_table(df.select(F.coalesce(terms, F.array().cast("array<string>")).alias("terms")), "terms", min_df)


# --- row features ------------------------------------------------------------

def basic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length in whitespace pieces, its log, a long-review flag and |rating - 3|."""
    df = reviews(spark, tables_dir)
    cols = feat.basic_columns(F.col("text"), F.col("rating"))
    return df.select(*KEYS, *[c.alias(n) for n, c in cols.items()])


def temporal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar features of the posting time in UTC."""
    df = reviews(spark, tables_dir).withColumn("ts", epoch_ms_to_ts(F.col("timestamp")))
    cols = feat.temporal_columns(F.col("ts"))
    return df.select(*KEYS, "ts", *[c.alias(n) for n, c in cols.items()])


# --- label statistics ----------------------------------------------------------

def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.class_balance(label_col(reviews(spark, tables_dir)), "is_helpful")


CLASS_BALANCE_SQL = """
with c as (select count(*) filter (where helpful_vote > 0) as positives,
                  count(*) filter (where not (helpful_vote > 0) or helpful_vote is null) as negatives,
                  count(*) as total from review_records)
select positives, negatives, total, positives / total as positive_share,
       case when positives = 0 then 0.0 else negatives / positives end as neg_pos_ratio,
       case when positives = 0 then 1.0 else negatives / positives end as suggested_weight
from c
"""


def label_threshold_sweep(spark: SparkSession, tables_dir: str, thresholds=(0, 1, 2, 5)) -> DataFrame:
    return labels.threshold_sweep_counts(reviews(spark, tables_dir), "helpful_vote", list(thresholds))


LABEL_THRESHOLD_SWEEP_SQL = """
select t.threshold::int as threshold, count(r.helpful_vote) filter (where r.helpful_vote > t.threshold) as positives,
       (count(r.helpful_vote) filter (where r.helpful_vote > t.threshold)) / (select count(*) from review_records) as share
from (values (0), (1), (2), (5)) t(threshold) cross join review_records r
group by t.threshold
"""


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.class_weights(label_col(reviews(spark, tables_dir)), "is_helpful", clamp=(0.1, 10.0))


CLASS_WEIGHTS_SQL = """
with c as (select count(*) filter (where helpful_vote > 0) as pos, count(*) - count(*) filter (where helpful_vote > 0) as neg
           from review_records)
select 0 as label, neg as rows, 1.0 as weight from c
union all
select 1, pos, least(greatest(neg / pos, 0.1), 10.0) from c
"""


def _review_numeric(df: DataFrame) -> dict:
    return {"rating": F.col("rating"), "helpful_vote": F.col("helpful_vote"), "review_length": whitespace_pieces(F.col("text"))}


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, max and exact interpolated quartiles of rating, votes and length."""
    df = reviews(spark, tables_dir)
    return reports.numeric_summary(df, _review_numeric(df))


def _text_features(df: DataFrame) -> DataFrame:
    return feat.add_wordlist_columns(spread_rows(df), "text").select(
        *df.columns, whitespace_pieces(F.col("text")).alias("review_length"), "word_count", "sent_score", "avg_word_len")


def feature_stats_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _text_features(reviews(spark, tables_dir))
    cols = {n: F.col(n) for n in ["rating", "review_length", "word_count", "sent_score"]}
    return reports.stats_by_label(df, cols, labels.helpful_label(F.col("helpful_vote")))


def label_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _text_features(reviews(spark, tables_dir))
    cols = {n: F.col(n) for n in ["rating", "review_length", "word_count", "avg_word_len", "sent_score"]}
    cols["verified"] = F.col("verified_purchase").cast("int")
    cols["image_count"] = F.size("images")
    return reports.label_correlation(df, cols, labels.helpful_label(F.col("helpful_vote")))


def label_rate_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Helpful rate per star rating and for long (> 100 pieces) versus short reviews."""
    df = reviews(spark, tables_dir)
    length = F.when(whitespace_pieces(F.col("text")) > 100, F.lit("long")).otherwise(F.lit("short"))
    out = reports.label_rates(df, {"rating": F.col("rating"), "length": length},
                              labels.helpful_label(F.col("helpful_vote")))
    return out.select("dimension", "value", "total", "positives", "rate")


LABEL_RATE_BY_VALUE_SQL = """
with r as (
  select rating, helpful_vote,
         len(regexp_split_to_array(coalesce(text, ''), '[\\t\\n\\x0B\\f\\r ]+')) as review_length
  from review_records)
select 'rating' as dimension, cast(rating as varchar) as value, count(*) as total,
       count(*) filter (where helpful_vote > 0) as positives,
       (count(*) filter (where helpful_vote > 0)) / count(*) as rate
from r group by rating
union all
select 'length', case when review_length > 100 then 'long' else 'short' end, count(*),
       count(*) filter (where helpful_vote > 0), (count(*) filter (where helpful_vote > 0)) / count(*)
from r group by 2
"""


# --- data quality ----------------------------------------------------------------

def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(reviews(spark, tables_dir))


REQUIRED_REVIEW_COLUMNS = ["asin", "parent_asin", "user_id", "text", "rating", "helpful_vote", "timestamp"]


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(reviews(spark, tables_dir), REQUIRED_REVIEW_COLUMNS)


CHECK_NOT_NULL_SQL = " union all ".join(
    f"select 'not_null:{c}' as \"check\", count(*) filter (where {c} is null) as violations, "
    f"count(*) filter (where {c} is null) = 0 as passed from review_records" for c in REQUIRED_REVIEW_COLUMNS)


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique_key(reviews(spark, tables_dir), "asin")


CHECK_UNIQUE_KEY_SQL = """
select count(*) as rows, count(distinct asin) as distinct_ids, count(*) - count(distinct asin) as surplus,
       count(*) - count(distinct asin) = 0 as passed
from review_records
"""


# --- grouped statistics --------------------------------------------------------

def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = reviews(spark, tables_dir)
    return profiles.entity_profile(df, "user_id", F.col("rating"), whitespace_pieces(F.col("text")), "user")


def group_label_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = reviews(spark, tables_dir)
    return profiles.group_label_rate(df, {"user": "user_id", "product": "parent_asin"},
                                     labels.helpful_label(F.col("helpful_vote")))


GROUP_LABEL_RATE_SQL = """
select 'user' as key_type, user_id as key, count(*) as rows, count(*) filter (where helpful_vote > 0) as positives,
       (count(*) filter (where helpful_vote > 0)) / count(*) as rate
from review_records group by user_id
union all
select 'product', parent_asin, count(*), count(*) filter (where helpful_vote > 0),
       (count(*) filter (where helpful_vote > 0)) / count(*)
from review_records group by parent_asin
"""


def target_encode_loo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leave-one-out helpful rate of each row's user and product."""
    df = label_col(reviews(spark, tables_dir)).select(*KEYS, "parent_asin", "is_helpful")
    df = profiles.leave_one_out_rate(df, "user_id", "is_helpful", "user_helpful_ratio")
    df = profiles.leave_one_out_rate(df, "parent_asin", "is_helpful", "product_helpful_ratio")
    return df.select(*KEYS, "parent_asin", "is_helpful", "user_helpful_ratio", "product_helpful_ratio")


TARGET_ENCODE_LOO_SQL = """
with r as (select asin, user_id, timestamp, parent_asin, case when helpful_vote > 0 then 1 else 0 end as is_helpful
           from review_records),
u as (select user_id, sum(is_helpful) s, count(*) c from r group by user_id),
p as (select parent_asin, sum(is_helpful) s, count(*) c from r group by parent_asin)
select r.asin, r.user_id, r.timestamp, r.parent_asin, r.is_helpful::int as is_helpful,
       case when u.c <= 1 then 0.0 else (u.s - r.is_helpful) / (u.c - 1) end as user_helpful_ratio,
       case when p.c <= 1 then 0.0 else (p.s - r.is_helpful) / (p.c - 1) end as product_helpful_ratio
from r join u on r.user_id is not distinct from u.user_id join p on r.parent_asin is not distinct from p.parent_asin
"""


def target_stats_fit_apply(spark: SparkSession, tables_dir: str, cutoff: str = "2020-01-01 00:00:00",
                           out_dir: str | None = None) -> DataFrame:
    """Fit per-user and per-product helpful rates on rows before `cutoff`; apply to the rest.

    The two statistics tables are written (key, label_sum, row_count) and the
    later rows are scored from the written copies, so test labels are never read.
    """
    from ..session import new_work_dir

    df = reviews(spark, tables_dir)
    cut_ms = F.unix_millis(F.lit(cutoff).cast("timestamp"))
    train = df.where(F.col("timestamp") < cut_ms)
    test = df.where(~(F.col("timestamp") < cut_ms) | F.col("timestamp").isNull()).select(*KEYS, "parent_asin")
    out = out_dir or new_work_dir(spark, "target_stats")
    label = labels.helpful_label(F.col("helpful_vote"))
    profiles.target_stats(train, "user_id", label).write.mode("overwrite").parquet(f"{out}/user_stats")
    profiles.target_stats(train, "parent_asin", label).write.mode("overwrite").parquet(f"{out}/product_stats")
    user_stats = spark.read.parquet(f"{out}/user_stats")
    product_stats = spark.read.parquet(f"{out}/product_stats")
    res = profiles.apply_target_stats(test, "user_id", user_stats, "user_rate")
    res = profiles.apply_target_stats(res, "parent_asin", product_stats, "product_rate")
    return res.select(*KEYS, "parent_asin", "user_rate", "product_rate")


TARGET_STATS_FIT_APPLY_SQL = """
with tr as (select * from review_records where timestamp < 1577836800000),
te as (select * from review_records where not (timestamp < 1577836800000) or timestamp is null),
u as (select user_id k, count(*) filter (where helpful_vote > 0) / count(*) rate from tr group by user_id),
p as (select parent_asin k, count(*) filter (where helpful_vote > 0) / count(*) rate from tr group by parent_asin)
select te.asin, te.user_id, te.timestamp, te.parent_asin, coalesce(u.rate, 0.0) as user_rate,
       coalesce(p.rate, 0.0) as product_rate
from te left join u on te.user_id = u.k left join p on te.parent_asin = p.k
"""


# --- sampling, splits and folds ------------------------------------------------------

def sample_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return sampling.sample_rows(reviews(spark, tables_dir), fraction, seed)


def stratified_holdout(spark: SparkSession, tables_dir: str, val_frac: float = 0.1, seed: int = 42) -> DataFrame:
    df = reviews(spark, tables_dir)
    d = sampling.stratified_holdout(df.withColumn("label", labels.helpful_label(F.col("helpful_vote"))),
                                    "label", val_frac, seed, cols=df.columns)
    return d.select(*KEYS, "helpful_vote", "label", "is_validation")


def stratified_kfold(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    df = reviews(spark, tables_dir)
    d = sampling.stratified_kfold(df.withColumn("label", labels.helpful_label(F.col("helpful_vote"))),
                                  "label", k, seed, cols=df.columns)
    return d.select(*KEYS, "helpful_vote", "label", "fold")


def weak_labels_heuristic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted score of rating, length, sentiment, words and user helpful ratio, cut at its median."""
    df = label_col(reviews(spark, tables_dir))
    df = feat.add_wordlist_columns(df, "text").select(
        *KEYS, "rating", "is_helpful", whitespace_pieces(F.col("text")).alias("review_length"), "sent_score", "word_count")
    df = profiles.leave_one_out_rate(df, "user_id", "is_helpful", "user_helpful_ratio")

    def term(weight, c):
        return F.coalesce(F.lit(weight) * c, F.lit(0.0))

    score = (term(0.3, F.col("rating") / 5) + term(0.2, F.log1p(F.col("review_length").cast("double")))
             + term(0.2, (F.col("sent_score") + 1) / 2) + term(0.15, F.log1p(F.col("word_count").cast("double")))
             + term(0.15, F.col("user_helpful_ratio")))
    path = f"{new_work_dir(spark, 'weak_labels')}/scores"  # texts are cleaned once for both the median and the labels
    df.select(*KEYS, score.alias("score")).write.parquet(path)
    scored = spark.read.parquet(path)
    median = scored.agg(F.percentile_approx("score", 0.5, 10000).alias("m")).first()["m"]
    return scored.select(*KEYS, "score", F.when(F.col("score") >= F.lit(median), 1).otherwise(0).cast("int").alias("weak_label"))


def split_train_test(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42,
                     out_dir: str | None = None) -> DataFrame:
    """Labelled review rows split into train and test by a seeded row hash; both sets written.

    Also writes NULL counts of required columns and the class balance per split.
    """
    from ..session import new_work_dir

    raw = reviews(spark, tables_dir)
    df = sampling.assign_split(label_col(raw), test_size, seed, cols=raw.columns)
    out = out_dir or new_work_dir(spark, "split")
    df.write.mode("overwrite").partitionBy("split").parquet(f"{out}/splits")
    stored = spark.read.parquet(f"{out}/splits")
    quality.check_not_null(stored, REQUIRED_REVIEW_COLUMNS).write.mode("overwrite").json(f"{out}/null_report")
    (stored.groupBy("split").agg(F.count_if(F.col("is_helpful") == 1).alias("positives"),
                                 F.count(F.lit(1)).alias("rows"))
     .withColumn("positive_share", safe_div(F.col("positives"), F.col("rows")))
     .write.mode("overwrite").json(f"{out}/class_balance"))
    return stored.select("asin", "user_id", "timestamp", "helpful_vote", "is_helpful", "split")
