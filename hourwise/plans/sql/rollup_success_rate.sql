SELECT * FROM ${range_features} WHERE metric = 'success_rate'
