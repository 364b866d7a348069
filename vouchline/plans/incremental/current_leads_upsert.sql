SELECT lead_id, * EXCLUDE (lead_id) FROM current_lead_rows
