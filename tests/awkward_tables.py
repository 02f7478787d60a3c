"""A copy of the small dataset with synthetic data quality issues injected for testing.

Required columns become too sparse, normally sparse columns are fully populated, one table is empty,
one customer has many conflicting applications, counts overflow, and CSV extracts are malformed.
"""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import query_duckdb

_CORRUPT_LINES = r"""
    (1, 1, 'AMT_CREDIT_SUM,"Sk_Id_Curr",unknown,sk_id_curr,days_credit,credit_type,'),
    (1, 2, '-1.50,007,x,not a number,-2147483648," a ""b"", c ",'),
    (1, 3, '1e3,1,,,1,,'), (1, 4, '1., 1,,,1,,'), (1, 5, '1,9223372036854775808,,,1,,'),
    (1, 6, '1,1,,,2147483648,,'), (1, 7, '1,1,,,1,a"b,'), (1, 8, '1,1,,,1,"a"b,'), (1, 9, '1,1'),
    (1, 10, ''), (1, 11, ',,,,,"",'), (1, 12, '"2","3",,,"4",\,'), (1, 13, '1,١,,,1,,'), (1, 14, ' '),
    (1, 15, '1,1,,,1,"' || repeat('long ""text"", ', 20000) || '",'),
    (1, 16, repeat('9', 400) || ',1,,,1,,'), (1, 17, '"1,5",1,,,1,,'),
    (2, 2, '1,2'), (3, 1, ''), (3, 2, '1'), (4, 1, 'a,"b'), (4, 2, '1,2'), (5, 1, 'only,a,header')
"""

_CORRUPTION_QUERIES = {
    "application": """
        SELECT * REPLACE (
            if(sk_id_curr % 7 = 0, min(sk_id_curr) OVER (), sk_id_curr) AS sk_id_curr,
            if(sk_id_curr % 5 = 0, amt_annuity, NULL) AS amt_annuity,
            if(sk_id_curr % 5 = 0, cnt_fam_members, NULL) AS cnt_fam_members,
            NULL::VARCHAR AS occupation_type,
            NULL::DOUBLE AS ext_source_3,
            round(ifnull(ext_source_1, ext_source_2), 1) AS ext_source_1,
            ifnull(officer_note, ' no' || chr(11) || chr(12) || 'note ') AS officer_note,
            if(sk_id_curr % 11 = 0, 365243, days_birth) AS days_birth,
            if(sk_id_curr % 13 = 0, '', name_contract_type) AS name_contract_type,
            if(sk_id_curr % 17 = 0, 'it''s a \\ ${label}', name_housing_type) AS name_housing_type)
        FROM application""",
    "bureau": """
        SELECT * REPLACE (if(sk_id_bureau % 4 = 0, amt_credit_sum_debt, NULL) AS amt_credit_sum_debt)
        FROM bureau
        UNION ALL SELECT * REPLACE (sk_id_curr + 3 AS sk_id_curr) FROM bureau WHERE sk_id_bureau % 10 = 0""",
    "bureau_balance": """
        SELECT * REPLACE (if(months_balance % 4 = 0, status, NULL) AS status) FROM bureau_balance""",
    "previous_application": """
        SELECT * REPLACE (if(sk_id_prev % 9 = 0, 1e12, cnt_payment) AS cnt_payment,
                          NULL::DOUBLE AS days_last_due)
        FROM previous_application""",
    "pos_cash_balance": """
        SELECT * REPLACE (
            CASE sk_id_prev % 10 WHEN 0 THEN -3.9 WHEN 1 THEN 2e9 ELSE cnt_instalment END AS cnt_instalment,
            if(sk_id_prev % 20 = 1, -2e9, cnt_instalment_future) AS cnt_instalment_future)
        FROM pos_cash_balance""",
    "credit_card_balance": "FROM credit_card_balance LIMIT 0",
    "installments_payments": "FROM installments_payments UNION ALL FROM installments_payments",
    "application_feed": """
        SELECT * REPLACE (if(event_id % 4 = 0, NULL, cnt_children) AS cnt_children,
                          if(event_id % 5 = 0, NULL, flag_own_car) AS flag_own_car,
                          if(event_id % 7 = 0, NULL, amt_income_total) AS amt_income_total)
        FROM application_feed""",
    "bureau_csv_lines": f"FROM bureau_csv_lines UNION ALL VALUES {_CORRUPT_LINES}",
}


def write(source_dir: str, folder: Path) -> str:
    for name, query in _CORRUPTION_QUERIES.items():
        pq.write_table(query_duckdb(source_dir, query), folder / f"{name}.parquet")
    return str(folder)
