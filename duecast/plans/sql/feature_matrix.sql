SELECT id, default_payment, features.* FROM {model_inputs}
