coalesce(
    CASE WHEN coalesce(trim($1, ' '), '') = '' THEN 'Unknown' END,
    (SELECT listed.carrier FROM carrier_prefixes listed WHERE prefix = left(upper(trim($1, ' ')), 3)),
    CASE WHEN regexp_matches(upper(trim($1, ' ')), '^N[0-9]') THEN 'General Aviation' END,
    'Other'
)
