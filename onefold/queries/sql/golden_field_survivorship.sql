SELECT match_key,
    arg_min(first_name, place) FILTER (first_name <> '') AS first_name,
    arg_min(last_name, place) FILTER (last_name <> '') AS last_name,
    arg_min(date_of_birth, place) FILTER (date_of_birth IS NOT NULL) AS date_of_birth,
    arg_min(ssn_last4, place) FILTER (ssn_last4 <> '') AS ssn_last4,
    arg_min(zip_code, place) FILTER (zip_code <> '') AS zip_code,
    arg_min(plan_code, place) FILTER (plan_code <> '') AS plan_code,
    arg_min(source_system, place) FILTER (zip_code <> '') AS zip_source,
    arg_min(source_system, place) FILTER (plan_code <> '') AS plan_source,
    len(list_filter([
        min(place) FILTER (first_name <> ''),
        min(place) FILTER (last_name <> ''),
        min(place) FILTER (date_of_birth IS NOT NULL),
        min(place) FILTER (ssn_last4 <> ''),
        min(place) FILTER (zip_code <> ''),
        min(place) FILTER (plan_code <> '')
    ], lambda donor: donor > 1))::INT AS filled_columns
FROM ${ranked_rows}
WHERE match_key <> ''
GROUP BY match_key
