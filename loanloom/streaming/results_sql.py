"""DuckDB SQL for the final results of streaming jobs that have no batch equivalent."""

from loanloom.plans.history_sql import build_indicator_queries
from loanloom.plans.loading_sql import select_valid_records
from loanloom.plans.profiles_sql import COLUMN_RANGES
from loanloom.sources.tables_sql import (
    DOUBLES,
    TEXT,
    integer_type,
    precision_class,
    unpivot_string_columns,
)

SOUND_PAYMENT_RECORDS = select_valid_records("installments")

MEAN_STATUS_SHARES = f"""
    SELECT sk_id_curr, status, count(*) AS n_credits, avg(share) AS mean_share
    FROM bureau
    JOIN (SELECT sk_id_bureau, name AS status, avg(value) AS share
          FROM ({build_indicator_queries("bureau_balance", "sk_id_bureau", {"status": ""})[0]}) GROUP BY ALL)
    USING (sk_id_bureau)
    WHERE sk_id_curr IS NOT NULL GROUP BY ALL"""

CARD_RANGES = f"""
    SELECT column_name, n_values, min_int, max_int, min_double, max_double,
           CASE WHEN column_name IN {tuple(DOUBLES["credit_card"])}
                THEN {precision_class("greatest(-min_double, max_double)")}
                ELSE {integer_type("min_int", "max_int")} END AS narrowest
    FROM ({COLUMN_RANGES}) WHERE table_name = 'credit_card'"""

APPLICANT_VOCABULARY = f"""
    SELECT name AS column_name, value, min(file_pos) AS first_pos,
           rank() OVER (PARTITION BY name ORDER BY min(file_pos)) - 1 AS code,
           count(*) AS n_applicants, count(*) FILTER (target = 1) AS n_defaults
    FROM {unpivot_string_columns("application_train", "file_pos, target", TEXT["application_train"])}
    WHERE value IS NOT NULL GROUP BY name, value"""
