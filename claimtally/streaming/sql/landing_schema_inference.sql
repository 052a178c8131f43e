SELECT feed, field_name,
       CASE WHEN bool_and(json_kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(json_kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(json_kind = 'ARRAY') THEN 'array'
            WHEN bool_and(json_kind = 'OBJECT') THEN 'struct'
            ELSE 'string' END AS inferred_type,
       count(json_kind) AS filled_count
FROM landing_fields GROUP BY feed, field_name
