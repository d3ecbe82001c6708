"""Common table expressions shared by the SQL definitions of the jobs."""

IS_VALID = """step IS NOT NULL AND type IS NOT NULL AND name_orig IS NOT NULL AND name_dest IS NOT NULL
      AND is_fraud IS NOT NULL AND is_flagged_fraud IS NOT NULL AND amount >= 0"""

VALID_PAYMENTS = f"""valid AS (
    SELECT *, is_fraud <> 0 AS fraud, ((step::BIGINT - 1) // 24 + 1)::INT AS sim_day,
           (old_balance_org - new_balance_org) - amount AS drain, ln(1 + abs(amount)) AS log_amount
    FROM payments
    WHERE {IS_VALID}
)"""

NUMBERED_FACTS = f"""facts AS (
    FROM (SELECT row_number() OVER (ORDER BY payment_id) AS transaction_id, * FROM payments) WHERE {IS_VALID}
)"""

IS_IN_SCOPE_PRODUCT = "product IN ('Checking or savings account', 'Credit card')"

IN_SCOPE_COMPLAINTS = (
    f"kept AS (SELECT DISTINCT * FROM complaints WHERE {IS_IN_SCOPE_PRODUCT})"
)

MONTHLY_COMPLAINTS = f"""{IN_SCOPE_COMPLAINTS},
monthly AS (
    SELECT product, date_trunc('month', date_received)::DATE AS month, count(*) AS complaint_count
    FROM kept WHERE date_received IS NOT NULL GROUP BY ALL
)"""

TYPE_MOMENTS = """type_moments AS (
    SELECT type, avg(amount) AS mean, CASE WHEN min(amount) < max(amount) THEN stddev_samp(amount) END AS sd
    FROM valid GROUP BY type
)"""

_PAYMENT_HEADER = """['step', 'type', 'amount', 'nameOrig', 'oldbalanceOrg', 'newbalanceOrig', 'nameDest',
    'oldbalanceDest', 'newbalanceDest', 'isFraud', 'isFlaggedFraud']"""

_COMPLAINT_HEADER = """['Complaint ID', 'Date received', 'Product', 'Sub-product', 'Issue', 'Company', 'State',
    'Company response to consumer']"""


def _delivered_records_sql(source: str, required_columns: str) -> str:
    """Build the ``<source>_files`` and ``<source>_records`` CTEs; the latter holds the required fields in ``f``."""
    return f"""{source}_split AS (
    SELECT *, [CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END
               FOR x IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM {source}_csv
),
{source}_files AS (
    SELECT *, [x FOR x IN {required_columns} IF NOT list_contains(header, x)][1] AS first_missing,
           len([x FOR x IN header IF NOT list_contains({required_columns}, x)])::INT AS extra_columns
    FROM (SELECT file_name, coalesce(any_value(fields) FILTER (record_no = 1), []) AS header,
                 count(*) FILTER (record_no <> 1 AND record_text <> '') AS data_records
          FROM {source}_split GROUP BY file_name)
),
{source}_records AS (
    SELECT file_name, record_no,
           [nullif(nullif(nullif(fields[list_position(header, x)], ''), 'N/A'), 'None') FOR x IN {required_columns}] AS f
    FROM {source}_split JOIN {source}_files USING (file_name)
    WHERE first_missing IS NULL AND record_no <> 1 AND record_text <> '' AND len(fields) = len(header)
)"""


STAGED_PAYMENTS = f"""{_delivered_records_sql("payment", _PAYMENT_HEADER)},
staged_payments AS (
    SELECT file_name, record_no, TRY_CAST(f[1] AS INT) AS step, f[2] AS type, TRY_CAST(f[3] AS DOUBLE) AS amount,
           f[4] AS name_orig, TRY_CAST(f[5] AS DOUBLE) AS old_balance_org, TRY_CAST(f[6] AS DOUBLE) AS new_balance_org,
           f[7] AS name_dest, TRY_CAST(f[8] AS DOUBLE) AS old_balance_dest,
           TRY_CAST(f[9] AS DOUBLE) AS new_balance_dest,
           TRY_CAST(f[10] AS INT) AS is_fraud, TRY_CAST(f[11] AS INT) AS is_flagged_fraud
    FROM payment_records
    WHERE list_bool_and([x IS NULL OR (regexp_full_match(x, ' *[+-]?[0-9]+ *') AND TRY_CAST(x AS INT) IS NOT NULL)
                         FOR x IN [f[1], f[10], f[11]]])
      AND list_bool_and([x IS NULL OR (regexp_full_match(x, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                                       AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))
                         FOR x IN [f[3], f[5], f[6], f[8], f[9]]])
)"""

STAGED_COMPLAINTS = f"""{_delivered_records_sql("complaint", _COMPLAINT_HEADER)},
staged_complaints AS (
    SELECT f[1] AS complaint_id, f[2] AS date_received, f[3] AS product, f[4] AS sub_product, f[5] AS issue,
           f[6] AS company, f[7] AS state, f[8] AS resolution
    FROM complaint_records WHERE {IS_IN_SCOPE_PRODUCT}
)"""

CURRENT_COMPLAINTS = """current_complaints AS (
    SELECT * FROM (FROM complaints UNION ALL BY NAME FROM complaint_updates)
    QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
)"""


def delivered_facts_sql(delivery_no_expr: str) -> str:
    """Build the fact table query, using ``delivery_no_expr`` to assign each ``payment_files`` row to a delivery."""
    return f"""
WITH {STAGED_PAYMENTS},
deliveries AS (SELECT file_name, ({delivery_no_expr})::INT AS delivery_no FROM payment_files),
facts AS (FROM staged_payments JOIN deliveries USING (file_name) WHERE {IS_VALID}),
accounts AS (
    SELECT name, row_number() OVER (ORDER BY min(delivery_no), name) AS id
    FROM (SELECT unnest([name_orig, name_dest]) AS name, delivery_no FROM facts) GROUP BY name
)
SELECT row_number() OVER (ORDER BY file_name, record_no) AS transaction_id, delivery_no, file_name, record_no, step,
       type AS type_name, amount, sender.id AS sender_account_id, name_orig AS sender_name,
       receiver.id AS receiver_account_id, name_dest AS receiver_name, is_fraud <> 0 AS is_fraud
FROM facts JOIN accounts sender ON name_orig = sender.name JOIN accounts receiver ON name_dest = receiver.name
"""
