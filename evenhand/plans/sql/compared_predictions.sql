-- uses: audit_table
-- Audited rows of registered models beside the baseline's prediction for the same record.
SELECT own.*, baseline_id, debiased_for, base.prediction AS baseline_prediction
FROM audit_table AS own
JOIN model_registry AS registry ON own.model_id = registry.model_id
JOIN audit_table AS base ON base.model_id = baseline_id AND base.row_id = own.row_id
