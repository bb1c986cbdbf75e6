-- The rated windows that count towards an error budget.
SELECT *, total_count * (100 - rate) / 100 AS missed, total_count * (100 - target) / 100 AS allowed
FROM ${rated_windows}
WHERE total_count > 0 AND rate BETWEEN 0 AND 100 AND target BETWEEN 0 AND 100
