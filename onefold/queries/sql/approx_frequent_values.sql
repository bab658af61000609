WITH cells AS (
    SELECT unnest(['match_key', 'last_name', 'date_of_birth', 'ssn_last4', 'zip_code']) AS column_name,
        unnest([match_key, last_name, date_of_birth::TEXT, ssn_last4, zip_code]) AS frequent_value
    FROM members_staged
)
SELECT *, count(*) AS row_estimate
FROM cells
WHERE frequent_value IS NOT NULL
GROUP BY ALL
HAVING 200 * row_estimate >= (SELECT count(*) FROM members_staged)
