"""DuckDB reference queries for the summary jobs."""

from loanloom.sources.tables_sql import (
    DOUBLES,
    INTEGERS,
    TEXT,
    nan_to_null,
    unpivot_string_columns,
)

OUTCOME_COUNTS = """count(*) AS n_applicants, count(*) FILTER (target IN (0, 1)) AS n_labelled,
    count(*) FILTER (target = 1) AS n_defaults,
    avg(target) FILTER (target IN (0, 1)) AS default_rate"""

CLASS_BALANCE = """
    SELECT target, count(*) AS n_applicants FROM application_train
    WHERE target IS NOT NULL GROUP BY target"""

DEFAULT_RATE_BY_CATEGORY = f"""
    SELECT name AS column_name, value, {OUTCOME_COUNTS}
    FROM {unpivot_string_columns("application_train", "target", TEXT["application_train"])}
    WHERE value IS NOT NULL GROUP BY ALL"""

PAYMENT_COUNTS = f"""
    SELECT sk_id_curr, count(sk_id_prev) AS n_sk_id_prev, count(days_paid) AS n_days_paid,
           count({nan_to_null("amt_paid")}) AS n_amt_paid
    FROM installments WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

CARD_MEANS = f"""
    SELECT sk_id_prev, {", ".join(
        f"avg({nan_to_null(column)}) AS {column}"
        for column in INTEGERS["credit_card"] + DOUBLES["credit_card"])}
    FROM credit_card GROUP BY sk_id_prev"""

OUTCOME_SHARES_BY_CHANNEL = """
    SELECT channel, category AS outcome, avg((own IS NOT DISTINCT FROM category)::DOUBLE) AS share
    FROM (SELECT channel, outcome AS own,
                 unnest((SELECT list(DISTINCT outcome) FROM previous_application)) AS category
          FROM previous_application)
    WHERE channel IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""

PAYMENTS_WITH_COUNT = """
    SELECT file_pos, sk_id_prev, sk_id_curr,
           CASE WHEN sk_id_curr IS NOT NULL
                THEN count(sk_id_prev) OVER (PARTITION BY sk_id_curr) END AS count_prev_per_curr
    FROM installments"""
