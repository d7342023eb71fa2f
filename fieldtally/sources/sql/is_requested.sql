supplier_duns = duns
AND ${utc_period day last_action_timestamp} BETWEEN start_date AND coalesce(end_date, DATE 'infinity')
