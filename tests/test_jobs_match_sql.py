"""Every job with an exact result gives the rows of its plain SQL definition."""

import pytest

from tallyveil.analytics import jobs as analytics
from tallyveil.analytics import sql as analytics_sql
from tallyveil.governance import jobs as governance
from tallyveil.governance import sql as governance_sql
from tallyveil.incremental import jobs as incremental
from tallyveil.incremental import sql as incremental_sql
from tallyveil.learning import jobs as learning
from tallyveil.learning import sql as learning_sql
from tallyveil.masking import jobs as masking
from tallyveil.masking import sql as masking_sql
from tallyveil.models import jobs as models
from tallyveil.models import sql as models_sql
from tallyveil.plans import jobs as plans
from tallyveil.plans import sql as plans_sql
from tallyveil.quality import jobs as quality
from tallyveil.quality import sql as quality_sql
from tallyveil.session import map_concurrently
from tallyveil.sources import jobs as sources
from tallyveil.sources import sql as sources_sql
from tallyveil.streaming import jobs as streaming
from tallyveil.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    analytics.sales_rollup: analytics_sql.SALES_ROLLUP_SQL,
    analytics.sales_trend: analytics_sql.SALES_TREND_SQL,
    analytics.top_customers_by_region: analytics_sql.TOP_CUSTOMERS_SQL,
    analytics.customer_sales_summary: analytics_sql.CUSTOMER_SUMMARY_SQL,
    analytics.cohort_retention: analytics_sql.COHORT_RETENTION_SQL,
    analytics.rolling_active_customers: analytics_sql.TRAILING_CUSTOMERS_SQL,
    analytics.returns_and_discounts: analytics_sql.GROSS_TO_NET_SQL,
    analytics.shipping_lag: analytics_sql.SHIPPING_LAG_SQL,
    analytics.late_sales_restatement: analytics_sql.RESTATEMENTS_SQL,
    analytics.sales_by_region_as_of: analytics_sql.SALES_BY_REGION_AS_OF_SQL,
    analytics.sales_by_masked_prefecture: analytics_sql.SALES_BY_MASKED_PREFECTURE_SQL,
    governance.masked_read_inherited: governance_sql.ANSWERED_READS_SQL,
    governance.role_closure: governance_sql.ROLE_CLOSURE_SQL,
    governance.user_clearance: governance_sql.USER_CLEARANCE_SQL,
    governance.read_clearance_as_of: governance_sql.READ_AUDIT_SQL,
    governance.tag_lineage_gaps: governance_sql.TAG_GAPS_SQL,
    governance.linked_accounts: governance_sql.ACCOUNT_GROUPS_SQL,
    governance.account_exposure: governance_sql.ACCOUNT_EXPOSURE_SQL,
    governance.unused_clearance: governance_sql.UNUSED_CLEARANCE_SQL,
    governance.model_impact: governance_sql.MODEL_IMPACT_SQL,
    governance.documentation_coverage: governance_sql.DOCUMENTATION_COVERAGE_SQL,
    governance.account_erasure: governance_sql.ROWS_AFTER_ERASURE_SQL,
    governance.erasure_audit: governance_sql.ERASURE_TRACES_SQL,
    governance.tag_propagation: governance_sql.PROPAGATED_TAGS_SQL,
    incremental.orders_merge: incremental_sql.MERGED_ORDERS_SQL,
    incremental.fct_orders_incremental: models_sql.FCT_ORDERS_SQL,
    incremental.mart_incremental_refresh: incremental_sql.CORRECTED_SALES_BY_REGION_SQL,
    incremental.customer_snapshot: incremental_sql.CUSTOMER_HISTORY_SQL,
    incremental.address_upsert_tagged: incremental_sql.CURRENT_MASKED_ADDRESSES_SQL,
    learning.regional_sales_forecast: learning_sql.SALES_FORECAST_SQL,
    masking.address_publish: masking_sql.PUBLISHED_ADDRESSES_SQL,
    masking.mask_hash: masking_sql.HASHED_PLACES_SQL,
    masking.mask_anonymous: masking_sql.ANONYMISED_CONTACTS_SQL,
    masking.policy_level_1: masking_sql.LEVEL_1_POLICY_SQL,
    masking.policy_level_2: masking_sql.LEVEL_2_POLICY_SQL,
    masking.tagged_write: masking_sql.STORED_ANNOTATIONS_SQL,
    masking.tag_declaration_check: masking_sql.DECLARATION_PROBLEMS_SQL,
    masking.masked_read: masking_sql.MASKED_AS_DECLARED_SQL,
    masking.masked_hash_join: masking_sql.SEED_PLACE_MATCHES_SQL,
    masking.mask_added_method: masking_sql.LAST_FOUR_MASKED_SQL,
    masking.mask_numbers_and_dates: masking_sql.MASKED_FACT_SQL,
    masking.masked_column_visibility: masking_sql.COLUMN_VISIBILITY_SQL,
    masking.masked_group_sizes: masking_sql.GROUP_SIZES_SQL,
    masking.hash_exposure_audit: masking_sql.HASH_EXPOSURE_SQL,
    masking.retag_published_views: masking_sql.RETAGGED_ADDRESSES_SQL,
    masking.publish_by_grants: governance_sql.RECEIVED_BY_ROLE_SQL,
    models.stg_customers: models_sql.STG_CUSTOMERS_SQL,
    models.stg_orders: models_sql.STG_ORDERS_SQL,
    models.stg_lineitems: models_sql.STG_LINEITEMS_SQL,
    models.stg_nations: models_sql.STG_NATIONS_SQL,
    models.stg_regions: models_sql.STG_REGIONS_SQL,
    models.int_orders_with_items: models_sql.ORDERS_WITH_ITEMS_SQL,
    models.dim_customers: models_sql.DIM_CUSTOMERS_SQL,
    models.fct_orders: models_sql.FCT_ORDERS_SQL,
    models.mp_address: models_sql.ADDRESS_SQL,
    models.mart_sales_shared_sources: models_sql.SHARED_SALES_BY_REGION_SQL,
    plans.project_build: plans_sql.RELATION_REPORT_SQL,
    plans.mart_sales_by_region: models_sql.SALES_BY_REGION_SQL,
    plans.target_fact_diff: plans_sql.FACT_DIFF_SQL,
    plans.masked_dev_sample: plans_sql.SAMPLE_COUNTS_SQL,
    plans.mart_sales_screened: plans_sql.VALIDATED_SALES_BY_REGION_SQL,
    plans.build_declared_tags: plans_sql.VISIBLE_TAGGED_VALUES_SQL,
    quality.dq_suite: quality_sql.CHECK_REPORT_SQL,
    quality.dq_unique: quality_sql.DUPLICATE_KEYS_SQL,
    quality.dq_not_null: quality_sql.NULL_KEY_ROWS_SQL,
    quality.dq_relationships: quality_sql.ORPHAN_ROWS_SQL,
    quality.dq_line_key_unique: quality_sql.DUPLICATE_LINE_KEYS_SQL,
    quality.dq_documented_rules: quality_sql.DOCUMENTED_RULES_SQL,
    quality.quarantine_sources: quality_sql.QUARANTINE_OUTCOMES_SQL,
    quality.sales_reconciliation: quality_sql.LINE_RECONCILIATION_SQL,
    quality.order_total_reconciliation: quality_sql.MISMATCHED_TOTALS_SQL,
    quality.source_load_delays: quality_sql.LOAD_DELAYS_SQL,
    sources.source_scan: sources_sql.SOURCE_SCAN_SQL,
    sources.seed_csv_load: sources_sql.SEED_ROWS_SQL,
    sources.seed_csv_rejects: sources_sql.SEED_REJECTS_SQL,
    sources.seed_type_inference: sources_sql.SEED_TYPES_SQL,
    streaming.stream_stage_lineitems: streaming_sql.DISTINCT_LINES_SQL,
    streaming.stream_sales_by_region: models_sql.SALES_BY_REGION_SQL,
    streaming.stream_order_line_match: streaming_sql.MATCHED_LINES_SQL,
    streaming.stream_masked_addresses: streaming_sql.MASKED_ARRIVALS_SQL,
    streaming.stream_dq_monitor: streaming_sql.DAILY_ORDER_CHECKS_SQL,
    streaming.stream_dim_customers: streaming_sql.CHANGED_DIMENSION_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_its_definition(spark, sample_dir, awkward_dir, empty_dir, job):
    def compare(source_dir):
        assert_matches_sql(
            job(spark, source_dir), REFERENCE_SQL_BY_JOB[job], source_dir
        )

    map_concurrently(spark, compare, [sample_dir, awkward_dir, empty_dir])
