-- Whole-cell US ten-digit phones as +1 and ten digits; others unchanged.
SELECT value,
       CASE WHEN regexp_full_match(value, '(\d{3}|\(\d{3}\))[-. ]?\d{3}[-. ]?\d{4}')
            THEN '+1' || regexp_replace(value, '[^0-9]', '', 'g') ELSE value END AS normalized
FROM (SELECT DISTINCT phone AS value FROM wh_orders)
