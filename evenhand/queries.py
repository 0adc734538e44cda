"""Registry of all queries and jobs, keyed by name for the CLI."""

from evenhand.jobs import (
    answer_requests,
    choose_and_release,
    classify_and_audit,
    explain_private_model,
    private_error_analysis,
    private_fair_audit,
)
from evenhand.plans import (
    cleaning,
    errors,
    evaluation,
    explanations,
    fairness,
    features,
    narration,
    privacy,
    private_reports,
    profiles,
    score_log,
    scoring,
)
from evenhand.streaming import monitors, records

_ALL_QUERIES = (
    classify_and_audit.classify_and_audit_job,
    private_fair_audit.private_fair_audit_job,
    private_error_analysis.private_error_analysis_job,
    explain_private_model.explain_private_model_job,
    choose_and_release.choose_and_release_job,
    answer_requests.answer_requests_job,
    profiles.missing_value_profile,
    profiles.preview_records,
    profiles.approx_census_profile,
    cleaning.dedup_census,
    cleaning.clean_census,
    cleaning.bin_complete_records,
    features.prepare_training_table,
    features.feature_catalog,
    features.encode_features,
    features.apply_stored_encoder,
    features.encode_decode_binned_table,
    features.stratified_split,
    features.random_split,
    features.split_class_distribution,
    scoring.batch_score_records,
    scoring.auc_early_stopping,
    scoring.split_count_importance,
    scoring.score_noise_and_audit,
    scoring.noise_sensitivity,
    score_log.validate_score_log,
    score_log.upsert_current_scores,
    score_log.merge_label_updates,
    score_log.audit_table,
    evaluation.confusion_matrix,
    evaluation.binary_metrics,
    evaluation.classification_report,
    evaluation.roc_auc,
    evaluation.privacy_utility_report,
    fairness.fairness_by_sex,
    fairness.fairness_intersectional,
    fairness.calibration_by_sex,
    fairness.mitigation_report,
    fairness.label_bias_audit,
    fairness.fairness_by_slice,
    fairness.group_error_rates,
    fairness.fairness_threshold_sweep,
    fairness.fairness_confidence_intervals,
    fairness.model_prediction_changes,
    privacy.publish_private_table,
    privacy.release_distortion,
    privacy.proxy_leakage,
    privacy.randomized_response_bits,
    privacy.randomized_response_labels,
    privacy.age_sex_crosstab,
    privacy.truth_probability_sweep,
    private_reports.crosstab_cell_errors,
    private_reports.crosstab_margin_errors,
    private_reports.estimate_true_shares,
    private_reports.true_attribute_audit,
    private_reports.noise_corrected_fairness,
    errors.confident_errors_quantile,
    errors.confident_errors_fixed,
    errors.approx_confident_threshold,
    errors.privacy_change_flags,
    errors.confidence_histogram,
    errors.cohort_describe,
    errors.feature_divergence,
    errors.error_report,
    errors.error_slices,
    explanations.tree_shap,
    explanations.top_contributions,
    explanations.global_shap,
    explanations.model_agnostic_global_shap,
    explanations.shap_gap_by_sex,
    explanations.confident_error_shap,
    explanations.confident_error_surrogates,
    explanations.confident_error_counterfactuals,
    explanations.ale_numeric,
    explanations.ale_categorical,
    explanations.local_surrogate_weights,
    explanations.counterfactual_search,
    explanations.model_agnostic_counterfactuals,
    explanations.single_edit_counterfactuals,
    explanations.counterfactual_diff,
    explanations.recourse_by_group,
    narration.narrate_explanations,
    narration.explanation_prompts,
    narration.parse_completions,
    narration.narration_feature_check,
    narration.narration_value_check,
    records.stream_ingest_deliveries,
    records.stream_score_records,
    records.stream_privatize_records,
    monitors.stream_daily_fairness,
    monitors.stream_private_crosstab,
    monitors.stream_confident_error_alerts,
    monitors.stream_late_label_accuracy,
)

QUERIES = {query.__name__: query for query in _ALL_QUERIES}
