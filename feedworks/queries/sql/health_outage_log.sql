-- Unbroken series of failing rounds per host and health check, closed by the next round that is ok.
WITH r AS (
  SELECT host, check_name, round_ts, bool_and(ok) AS fine FROM probe_readings GROUP BY host, check_name, round_ts),
g AS (
  SELECT *, sum(CASE WHEN fine THEN 1 ELSE 0 END) OVER (PARTITION BY host, check_name ORDER BY round_ts) AS passed
  FROM r),
s AS (
  SELECT host, check_name, passed, min(round_ts) AS started_at, count(*) AS n_rounds
  FROM g WHERE NOT fine GROUP BY host, check_name, passed)
SELECT s.host, s.check_name, s.started_at, g.round_ts AS recovered_at, s.n_rounds,
       CAST(floor((epoch_us(g.round_ts) - epoch_us(s.started_at)) / 1000000) AS BIGINT) AS duration_s
FROM s LEFT JOIN g ON g.host = s.host AND g.check_name = s.check_name AND g.fine AND g.passed = s.passed + 1
