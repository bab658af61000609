SELECT DISTINCT * FROM member_changes
WHERE change_type = 'delete'
    OR (change_type IN ('insert', 'update') AND date_of_birth IS NOT NULL AND first_name <> '' AND last_name <> '')
