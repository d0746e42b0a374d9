CASE WHEN json_type($1) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(($1) ->> '$' AS DOUBLE) END
