"""Each job that SQL can state is compared with its DuckDB query at sf0.01."""

import importlib

import pytest

from oracle import compare, duckdb_views

CASES = {
    "reviews": ["read_review_records", "normalize_columns", "define_label", "class_balance", "label_threshold_sweep",
                "class_weights", "label_rate_by_value", "check_not_null", "check_unique_key", "group_label_rate",
                "target_encode_loo", "target_stats_fit_apply"],
    "catalog": ["category_popularity"],
    "scores": ["area_under_curves", "average_precision", "pr_roc_curves", "confusion_matrix", "binary_metrics",
               "brier_score", "check_binary_label", "modulo_kfold", "ensemble_blend", "select_pseudo_labels",
               "cv_leaderboard"],
    "predictions": ["prediction_duplicate_report", "prediction_multiplicity_histogram", "prediction_summary",
                    "prediction_score_bands", "prediction_score_ecdf"],
}

PARAMS = [(m, f) for m, fs in CASES.items() for f in fs]


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_views(sf001)


@pytest.mark.parametrize("module,name", PARAMS)
def test_matches_sql(spark, sf001, con, module, name):
    mod = importlib.import_module(f"helpwise.plans.{module}")
    sql = getattr(mod, f"{name.upper()}_SQL")
    ok, msg = compare(getattr(mod, name)(spark, sf001), sql, sf001, con)
    assert ok, msg
