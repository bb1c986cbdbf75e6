-- All versions in the feature table after one refresh, whose own is later than any other time.
SELECT * FROM stored_features
UNION ALL BY NAME
SELECT *, TIMESTAMP '9000-01-01' AS updated_at FROM ${pending_features}
