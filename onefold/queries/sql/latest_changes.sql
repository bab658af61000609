SELECT * FROM ${usable_changes}
QUALIFY row_number() OVER (PARTITION BY source_system, source_member_id ORDER BY changed_at DESC, change_id DESC) = 1
