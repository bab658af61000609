SELECT test_name, table_name, failed_row_count, passed FROM ${check_outcomes} WHERE category = 'completeness'
