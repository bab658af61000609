SELECT id, match_key, source_system,
    coalesce(list_position(['source_a', 'source_c', 'source_b'], source_system), 4)::INT AS source_priority,
    place AS candidate_rank, source_count AS cluster_size, first_seen, last_seen,
    arg_min(id, place) OVER (PARTITION BY match_key) AS winner_id
FROM ${ranked_rows}
