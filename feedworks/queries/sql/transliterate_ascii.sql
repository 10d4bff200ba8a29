-- Accents stripped, stroke letters and ligatures folded, other non-ASCII as '?'.
WITH v AS (SELECT DISTINCT customer_name AS value FROM wh_orders),
f AS (
  SELECT value,
    replace(replace(replace(replace(replace(replace(
      translate(strip_accents(value), 'ØøŁłĐđĦħŦŧıĿŀ', 'OoLlDdHhTtiLl'),
      'ß', 'ss'), 'ẞ', 'SS'), 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE') AS folded
  FROM v)
SELECT value, regexp_replace(folded, '[^\x{00}-\x{7F}]', '?', 'g') AS result FROM f
