"""Jobs over a prediction file as read (row_no, review_id, probability_helpful)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import predictions as pr
from ..sources.delivered_csv import read_delivered_csv
from ..sources.tables import read_table

PREDICTION_COLUMNS = {"review_id": "string", "probability_helpful": "double"}


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_rows")


def read_prediction_file(spark: SparkSession, path: str) -> DataFrame:
    """A delivered prediction CSV (a file, or a folder of parts): file_row, review_id, probability_helpful.

    `file_row` is the record's position from 1, so the result can be cleaned,
    checked and summarised like the stored table, with it as the row order.  A
    file without one of the two columns is an error.
    """
    return read_delivered_csv(spark, path, PREDICTION_COLUMNS)


def validate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format, completeness, range, uniqueness and coverage checks of the file against the review ids it should cover."""
    expected = read_table(spark, tables_dir, "review_records").select("asin")
    return pr.validate_predictions(predictions(spark, tables_dir).select("review_id", "probability_helpful"), expected)


def clean_prediction_file(spark: SparkSession, tables_dir: str, strategy: str = "first",
                          out_dir: str | None = None) -> DataFrame:
    """Whole clean-up job: one row per id, written as CSV in file order, validated, with a metadata record.

    The CSV is written as ordered parts by a range repartition on row_no, so
    no single task holds the file; reading the parts in name order gives the
    rows in file order.
    """
    from ..session import new_work_dir
    from ..sources.sinks import write_csv_ordered, write_record

    out = out_dir or new_work_dir(spark, "clean_predictions")
    raw = predictions(spark, tables_dir)
    pr.dedupe_predictions(raw, strategy).write.parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    write_csv_ordered(stored, f"{out}/cleaned", "row_no")
    check = pr.validate_predictions(stored.select("review_id", "probability_helpful"), raw.select("review_id"))
    check.write.mode("overwrite").json(f"{out}/validation")
    before, after = raw.count(), stored.count()
    write_record(spark, {"rows_before": before, "rows_after": after, "rows_removed": before - after,
                         "strategy": strategy}, f"{out}/metadata")
    return stored


def prediction_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.duplicate_report(predictions(spark, tables_dir))


PREDICTION_DUPLICATE_REPORT_SQL = """
with c as (select review_id, count(*) n from prediction_rows group by review_id)
select sum(n)::bigint as total_rows, count(*) as distinct_ids, (sum(n) - count(*))::bigint as surplus_rows,
       100.0 * (sum(n) - count(*)) / sum(n) as surplus_pct,
       arg_min(review_id, (-n, review_id)) as top_id, max(n) as top_id_rows
from c
"""


def prediction_multiplicity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.multiplicity_histogram(predictions(spark, tables_dir))


PREDICTION_MULTIPLICITY_HISTOGRAM_SQL = """
with c as (select review_id, count(*) m from prediction_rows group by review_id)
select m as multiplicity, count(*) as ids, m * count(*) as rows from c group by m
"""


def prediction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.prediction_summary(predictions(spark, tables_dir))


PREDICTION_SUMMARY_SQL = """
with p as (select *, probability_helpful is null or isnan(probability_helpful) as miss from prediction_rows),
v as (select probability_helpful as x from p where not miss)
select (select count(*) from p) as rows, (select count(distinct review_id) from p) as distinct_ids,
       (select count(*) - count(distinct review_id) from p) as duplicate_rows,
       (select count(*) filter (where miss) from p) as missing,
       (select count(*) from v where x < 0 or x > 1) as out_of_range,
       (select avg(x) from v) as mean, (select stddev_samp(x) from v) as std,
       (select min(x) from v) as min, (select max(x) from v) as max,
       (select quantile_cont(x, 0.25) from v) as p25, (select quantile_cont(x, 0.5) from v) as p50,
       (select quantile_cont(x, 0.75) from v) as p75, (select quantile_cont(x, 0.9) from v) as p90
"""


def prediction_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.score_histogram(predictions(spark, tables_dir))


def prediction_score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.score_bands(predictions(spark, tables_dir))


PREDICTION_SCORE_BANDS_SQL = """
with b as (select case when probability_helpful is null or isnan(probability_helpful) then 'missing'
                       when probability_helpful < 0 or probability_helpful > 1 then 'outside'
                       when probability_helpful <= 0.3 then '0.0-0.3' when probability_helpful <= 0.5 then '0.3-0.5'
                       when probability_helpful <= 0.7 then '0.5-0.7' else '0.7-1.0' end as band
           from prediction_rows),
n as (select band, count(*) c from b group by band)
select l.band, coalesce(n.c, 0) as rows, coalesce(n.c, 0) / (select count(*) from prediction_rows) as share
from (values ('0.0-0.3'), ('0.3-0.5'), ('0.5-0.7'), ('0.7-1.0'), ('missing'), ('outside')) l(band)
left join n on l.band = n.band
"""


def prediction_score_ecdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.score_ecdf(predictions(spark, tables_dir))


PREDICTION_SCORE_ECDF_SQL = """
with v as (select probability_helpful + 0.0 as value, count(*) as rows from prediction_rows
           where probability_helpful is not null and not isnan(probability_helpful) group by 1)
select value, rows, sum(rows) over (order by value) as cum_rows,
       sum(rows) over (order by value) / sum(rows) over () as cum_share
from v
"""

