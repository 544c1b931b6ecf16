{{request_features}}
