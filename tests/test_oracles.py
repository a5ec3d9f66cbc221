"""Each job with a SQL statement of its result is compared with DuckDB at scale 0.01."""

import os

import pytest

from riskframe.plans import cleaning, columns, derive, drift, history, profile, scores, splits
from tests.oracle import assert_same, compare

CASES = {
    "class_weight": (profile.class_weight, profile.CLASS_WEIGHT_SQL),
    "value_counts": (profile.value_counts, profile.VALUE_COUNTS_SQL),
    "address_buckets": (cleaning.address_buckets, cleaning.ADDRESS_BUCKETS_SQL),
    "email_provider": (cleaning.email_provider, cleaning.EMAIL_PROVIDER_SQL),
    "card_flag_codes": (cleaning.card_flag_codes, cleaning.CARD_FLAG_CODES_SQL),
    "browser_family": (cleaning.browser_family, cleaning.BROWSER_FAMILY_SQL),
    "device_brand": (cleaning.device_brand, cleaning.DEVICE_BRAND_SQL),
    "resolution_class": (cleaning.resolution_class, cleaning.RESOLUTION_CLASS_SQL),
    "id13_bins": (cleaning.id13_bins, cleaning.ID13_BINS_SQL),
    "collapse_rare": (cleaning.collapse_rare, cleaning.COLLAPSE_RARE_SQL),
    "calendar_features": (derive.calendar_features, derive.CALENDAR_FEATURES_SQL),
    "amount_fraction": (derive.amount_fraction, derive.AMOUNT_FRACTION_SQL),
    "group_mean_ratio": (derive.group_mean_ratio, derive.GROUP_MEAN_RATIO_SQL),
    "group_std_ratio": (derive.group_std_ratio, derive.GROUP_STD_RATIO_SQL),
    "cross_features": (derive.cross_features, derive.CROSS_FEATURES_SQL),
    "label_encode": (derive.label_encode, derive.LABEL_ENCODE_SQL),
    "frequency_encode": (derive.frequency_encode, derive.FREQUENCY_ENCODE_SQL),
    "minmax_scale": (derive.minmax_scale, derive.MINMAX_SCALE_SQL),
    "standard_scale": (derive.standard_scale, derive.STANDARD_SCALE_SQL),
    "narrow_types": (derive.narrow_types, derive.NARROW_TYPES_SQL),
    "group_mode": (derive.group_mode, derive.GROUP_MODE_SQL),
    "card_amount_outliers": (derive.card_amount_outliers, derive.CARD_AMOUNT_OUTLIERS_SQL),
    "log_histogram": (columns.log_histogram, columns.LOG_HISTOGRAM_SQL),
    "density_grid": (columns.density_grid, columns.DENSITY_GRID_SQL),
    "chronological_split": (splits.chronological_split, splits.CHRONOLOGICAL_SPLIT_SQL),
    "card_history": (history.card_history, history.CARD_HISTORY_SQL),
    "feature_drift": (drift.feature_drift, drift.FEATURE_DRIFT_SQL),
    "align_predictions": (scores.align_predictions, scores.ALIGN_PREDICTIONS_SQL),
    "blend_mean": (scores.blend_mean, scores.BLEND_MEAN_SQL),
    "blend_power": (scores.blend_power, scores.BLEND_POWER_SQL),
    "blend_combinations": (scores.blend_combinations, scores.BLEND_COMBINATIONS_SQL),
    "final_blend_files": (scores.final_blend_files, scores.FINAL_BLEND_FILES_SQL),
    "template_fill": (scores.template_fill, scores.TEMPLATE_FILL_SQL),
    "score_filter": (scores.score_filter, scores.SCORE_FILTER_SQL),
    "threshold_labels": (scores.threshold_labels, scores.THRESHOLD_LABELS_SQL),
    "flagged_transactions": (scores.flagged_transactions, scores.FLAGGED_TRANSACTIONS_SQL),
    "roc_auc": (scores.roc_auc, scores.ROC_AUC_SQL),
    "log_loss": (scores.log_loss, scores.LOG_LOSS_SQL),
    "error_rate": (scores.error_rate, scores.ERROR_RATE_SQL),
    "review_cutoffs": (scores.review_cutoffs, scores.REVIEW_CUTOFFS_SQL),
    "member_score_profile": (scores.member_score_profile, scores.MEMBER_SCORE_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, name):
    job, sql = CASES[name]
    got, want = compare(job(spark, sf01), sql, sf01)
    assert_same(got, want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    job, sql = CASES[name]
    got, want = compare(job(spark, folder), sql, folder)
    assert_same(got, want)
