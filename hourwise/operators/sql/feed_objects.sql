-- Each feed line with its payload as `object`, null unless that is one well-formed JSON object.
SELECT *, CASE WHEN json_valid(payload) AND ltrim(payload, e' \t\r\n') LIKE '{%' THEN payload END AS object
FROM metrics_feed
