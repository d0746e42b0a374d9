CASE $1
    WHEN '7700' THEN 'GENERAL_EMERGENCY'
    WHEN '7600' THEN 'RADIO_FAILURE'
    WHEN '7500' THEN 'HIJACK'
END
