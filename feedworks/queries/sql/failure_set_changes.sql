-- Rounds whose non-empty set of failing checks differs from the host's previous round.
WITH r AS (
  SELECT host, round_ts,
         coalesce(string_agg(DISTINCT check_name, ',' ORDER BY check_name) FILTER (WHERE NOT ok), '') AS failing
  FROM probe_readings GROUP BY host, round_ts),
l AS (SELECT *, coalesce(lag(failing) OVER (PARTITION BY host ORDER BY round_ts), '') AS prev FROM r)
SELECT host, round_ts, failing, CAST(length(failing) - length(replace(failing, ',', '')) + 1 AS INTEGER) AS n_failing
FROM l WHERE failing <> '' AND failing <> prev
