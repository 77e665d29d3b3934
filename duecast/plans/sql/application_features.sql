SELECT event_id, features.* FROM {model_inputs: application_events}
