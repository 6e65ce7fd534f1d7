"""DuckDB SQL for the incremental refresh jobs, each expressed as a full rebuild."""

from loanloom.plans.history_sql import payment_features_sql
from loanloom.plans.loading_sql import get_export_schema, select_valid_records
from loanloom.plans.matrix_sql import matrix
from loanloom.sources.tables_sql import replace_nans_with_null

_ALL_PAYMENTS = f"(SELECT * FROM installments UNION ALL BY NAME {select_valid_records('installments')})"

MERGED_BUREAU = f"""
    WITH winners AS MATERIALIZED (
        SELECT {", ".join(get_export_schema("bureau"))}, file_id
        FROM ({select_valid_records("bureau", "received_at, file_id, record_no")})
        QUALIFY row_number() OVER (PARTITION BY sk_id_bureau
                                   ORDER BY received_at DESC, file_id DESC, record_no DESC) = 1)
    SELECT * FROM {replace_nans_with_null("bureau")} ANTI JOIN winners USING (sk_id_bureau)
    UNION ALL BY NAME SELECT * FROM winners"""

REFRESHED_PAYMENT_FEATURES = payment_features_sql(_ALL_PAYMENTS)

REFRESHED_TRAINING_MATRIX = matrix(
    lambda name: {"bureau": f"({MERGED_BUREAU})", "installments": _ALL_PAYMENTS}.get(
        name, name
    )
)
