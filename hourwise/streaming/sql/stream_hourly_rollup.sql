SELECT * FROM ${hourly_features}
