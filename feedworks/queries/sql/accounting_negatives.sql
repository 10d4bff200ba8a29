-- Bracketed accounting amounts rewritten with a leading minus.
SELECT value,
       CASE WHEN regexp_full_match(value, '\([$€£¥]?\d+(,\d{3})*(\.\d+)?\)')
            THEN '-' || substr(value, 2, length(value) - 2) ELSE value END AS result
FROM (SELECT DISTINCT total_amount AS value FROM wh_orders)
