SELECT * FROM ${range_features} WHERE metric = 'latency'
