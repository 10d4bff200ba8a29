-- Amount text without currency symbols.
SELECT value, regexp_replace(value, '[$€£¥]', '', 'g') AS result
FROM (SELECT DISTINCT amount AS value FROM wh_transactions)
