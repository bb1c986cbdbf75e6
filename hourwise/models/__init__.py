"""Statistical and machine learning models of traffic, latency, breaches and incidents."""
