SELECT * FROM current_lead_rows
