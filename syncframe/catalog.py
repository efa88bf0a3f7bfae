"""Catalog of the library's jobs by name; every job takes (spark, base) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from syncframe.plans import delivery, expense, hr, mileage, payables, privacy, reviews, runs, snapshots, targets, travel
from syncframe.streaming import change_feed, run_summary

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "expense_user_sync": expense.expense_user_sync,
    "expense_snapshot_apply": expense.expense_snapshot_apply,
    "user_field_diff": expense.user_field_diff,
    "people_csv_export": expense.people_csv_export,
    "people_import_file": expense.people_import_file,
    "snapshot_key_health": expense.snapshot_key_health,
    "outbox_payloads": expense.outbox_payloads,
    "employee_assembly": hr.employee_assembly,
    "canonical_employees": hr.canonical_employees,
    "employee_status": hr.employee_status,
    "driver_records": hr.driver_records,
    "travel_user_records": hr.travel_user_records,
    "supervisor_email_resolution": hr.supervisor_email_resolution,
    "cost_center_lookup": hr.cost_center_lookup,
    "org_label_lookup": hr.org_label_lookup,
    "program_assignment": hr.program_assignment,
    "budget_match": hr.budget_match,
    "direct_reports": hr.direct_reports,
    "supervisor_chain_depth": hr.supervisor_chain_depth,
    "changed_since_filter": hr.changed_since_filter,
    "active_employees": hr.active_employees,
    "expense_eligibility": hr.expense_eligibility,
    "job_code_filter": hr.job_code_filter,
    "scope_filter": hr.scope_filter,
    "state_filter": hr.state_filter,
    "dedupe_latest": hr.dedupe_latest,
    "filter_funnel": hr.filter_funnel,
    "contact_cleaning": hr.contact_cleaning,
    "date_cleaning": hr.date_cleaning,
    "hr_employee_load": hr.hr_employee_load,
    "field_violations": hr.field_violations,
    "employee_record_violations": hr.employee_record_violations,
    "people_quarantine": hr.people_quarantine,
    "snapshot_landing": targets.snapshot_landing,
    "response_classification": targets.response_classification,
    "code_normalization": targets.code_normalization,
    "payable_invoices": targets.payable_invoices,
    "overdue_invoices": targets.overdue_invoices,
    "payment_selection": targets.payment_selection,
    "snapshot_decode": targets.snapshot_decode,
    "amount_cleaning": targets.amount_cleaning,
    "payment_totals": targets.payment_totals,
    "status_transitions": targets.status_transitions,
    "external_payment_recording": targets.external_payment_recording,
    "payment_cancellation": targets.payment_cancellation,
    "payment_validation": targets.payment_validation,
    "active_expense_users": targets.active_expense_users,
    "active_vendors": targets.active_vendors,
    "vendor_search": payables.vendor_search,
    "vendor_csv_export": payables.vendor_csv_export,
    "invoice_csv_export": payables.invoice_csv_export,
    "invoice_file_load": payables.invoice_file_load,
    "vendor_file_load": payables.vendor_file_load,
    "invoice_totals": payables.invoice_totals,
    "payables_validation": payables.payables_validation,
    "validation_summary": payables.validation_summary,
    "vendor_id_remap": payables.vendor_id_remap,
    "vendor_sync": payables.vendor_sync,
    "invoice_sync": payables.invoice_sync,
    "payment_scheduling": payables.payment_scheduling,
    "payment_retry_run": payables.payment_retry_run,
    "payment_result_pairing": payables.payment_result_pairing,
    "payables_batch": payables.payables_batch,
    "vendor_field_diff": payables.vendor_field_diff,
    "invoice_field_diff": payables.invoice_field_diff,
    "vendor_validation": payables.vendor_validation,
    "mileage_driver_sync": mileage.mileage_driver_sync,
    "driver_attributes": mileage.driver_attributes,
    "driver_drift": mileage.driver_drift,
    "manager_carry_forward": mileage.manager_carry_forward,
    "audit_new_hires": mileage.audit_new_hires,
    "audit_terminations": mileage.audit_terminations,
    "audit_leaves": mileage.audit_leaves,
    "audit_manager_changes": mileage.audit_manager_changes,
    "audit_addresses": mileage.audit_addresses,
    "audit_rollup": mileage.audit_rollup,
    "driver_validation": mileage.driver_validation,
    "manager_phases": travel.manager_phases,
    "phase_limit": travel.phase_limit,
    "travel_user_sync": travel.travel_user_sync,
    "travel_phase_delivery": delivery.travel_phase_delivery,
    "id_crosswalk": travel.id_crosswalk,
    "manager_id_resolution": travel.manager_id_resolution,
    "scim_create_payloads": travel.scim_create_payloads,
    "scim_patch_payloads": travel.scim_patch_payloads,
    "travel_user_validation": travel.travel_user_validation,
    "text_redaction": privacy.text_redaction,
    "record_redaction": privacy.record_redaction,
    "column_masking": privacy.column_masking,
    "document_pii_scan": privacy.document_pii_scan,
    "change_stream_sync": change_feed.change_stream_sync,
    "expense_user_payloads": expense.expense_user_payloads,
    "expense_external_id_match": expense.expense_external_id_match,
    "expense_user_retirement": snapshots.expense_user_retirement,
    "payables_snapshot_apply": snapshots.payables_snapshot_apply,
    "vendor_archive": snapshots.vendor_archive,
    "vendor_snapshot_apply": snapshots.vendor_snapshot_apply,
    "travel_snapshot_apply": snapshots.travel_snapshot_apply,
    "travel_user_diff": travel.travel_user_diff,
    "payment_payloads": payables.payment_payloads,
    "bill_payment_reconciliation": reviews.bill_payment_reconciliation,
    "payables_aging": reviews.payables_aging,
    "open_failures": reviews.open_failures,
    "account_access_review": reviews.account_access_review,
    "run_summary_stream": run_summary.run_summary_stream,
    "run_summary": runs.run_summary,
    "run_summary_by_target": runs.run_summary_by_target,
    "acceptance_gate": runs.acceptance_gate,
    "errors_by_type": runs.errors_by_type,
    "error_samples": runs.error_samples,
    "run_progress": runs.run_progress,
    "metric_counters": runs.metric_counters,
    "metric_stats": runs.metric_stats,
    "metric_buckets": runs.metric_buckets,
    "metric_percentiles": runs.metric_percentiles,
    "metric_gauges": runs.metric_gauges,
}
