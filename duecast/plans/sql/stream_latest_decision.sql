SELECT application_id, event_id, applied_at, branch_id, credit_limit, default_probability,
       risk_label, coalesce(risk_label <> 'HIGH', true) AS approved,
       count(*) OVER (PARTITION BY application_id) AS events_seen
FROM {scored_events}
QUALIFY row_number() OVER (PARTITION BY application_id
                           ORDER BY applied_at DESC NULLS LAST, event_id DESC) = 1
