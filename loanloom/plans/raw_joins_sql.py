"""DuckDB SQL for the joins of applicants with their raw history."""

from collections.abc import Callable

from loanloom.plans.history_sql import INSTALLMENT_FEATURES
from loanloom.sources.tables_sql import head, replace_nans_with_null


def join_all_history(resolve_table: Callable[[str], str]) -> str:
    """Returns the wide table's FROM clause; ``resolve_table`` maps table names to relations."""
    return f"""
        FROM {resolve_table("application_train")} AS a
        LEFT JOIN {resolve_table("bureau")} AS b ON b.sk_id_curr = a.sk_id_curr
        LEFT JOIN {resolve_table("bureau_balance")} AS m ON m.sk_id_bureau = b.sk_id_bureau
        LEFT JOIN {resolve_table("previous_application")} AS p ON p.sk_id_curr = a.sk_id_curr
        LEFT JOIN {resolve_table("pos_cash")} AS s ON s.sk_id_prev = p.sk_id_prev
        LEFT JOIN {resolve_table("installments")} AS i ON i.sk_id_prev = p.sk_id_prev
        LEFT JOIN {resolve_table("credit_card")} AS c ON c.sk_id_prev = p.sk_id_prev"""


def _select_wide_history(resolve_table: Callable[[str], str]) -> str:
    return f"""
        SELECT a.sk_id_curr, a.target, b.file_pos AS file_pos_bureau, b.sk_id_bureau,
               b.credit_active, m.file_pos AS file_pos_bureau_balance, m.months_balance, m.status,
               p.sk_id_prev, p.file_pos AS file_pos_previous_application,
               s.file_pos AS file_pos_pos_cash, s.sk_id_curr AS sk_id_curr_pos_cash,
               s.months_balance AS months_balance_pos_cash, s.name_contract_status,
               i.file_pos AS file_pos_installments, i.sk_id_curr AS sk_id_curr_installments,
               c.file_pos AS file_pos_credit_card, c.sk_id_curr AS sk_id_curr_credit_card,
               c.months_balance AS months_balance_credit_card,
               c.name_contract_status AS name_contract_status_credit_card
        {join_all_history(resolve_table)}"""


WIDE_HISTORY = _select_wide_history(str)
SAMPLED_WIDE_HISTORY = _select_wide_history(lambda table: head(table, one_in=100))

WIDE_HISTORY_FANOUT = f"""
    SELECT sk_id_curr,
           count(DISTINCT [file_pos_bureau, file_pos_bureau_balance]) AS bureau_side,
           count(DISTINCT [file_pos_previous_application, file_pos_pos_cash,
                           file_pos_installments, file_pos_credit_card]) AS loan_side,
           count(*) AS n_joined_rows
    FROM ({WIDE_HISTORY}) GROUP BY sk_id_curr"""

APPLICANTS_WITH_PAYMENTS = f"""
    SELECT sk_id_curr, target, amt_income, i.file_pos AS file_pos_installments, sk_id_prev,
           payment_no, amt_due, amt_paid
    FROM {replace_nans_with_null("application_train")}
    LEFT JOIN {replace_nans_with_null("installments")} AS i USING (sk_id_curr)"""

APPLICANTS_WITH_PAYMENT_FEATURES = f"""
    SELECT * FROM (SELECT sk_id_curr, target FROM application_train)
    LEFT JOIN ({INSTALLMENT_FEATURES}) USING (sk_id_curr)"""

APPLICATIONS_WITH_STATEMENTS = f"""
    SELECT *
    FROM (SELECT * RENAME (file_pos AS file_pos_x, sk_id_curr AS sk_id_curr_x,
                           cnt_terms AS cnt_terms_x)
          FROM {replace_nans_with_null("previous_application")})
    LEFT JOIN (SELECT * RENAME (file_pos AS file_pos_y, sk_id_curr AS sk_id_curr_y,
                                cnt_terms AS cnt_terms_y)
               FROM {replace_nans_with_null("pos_cash")}) USING (sk_id_prev)"""
