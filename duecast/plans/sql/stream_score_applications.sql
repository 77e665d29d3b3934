SELECT * EXCLUDE branch_id FROM {scored_events}
