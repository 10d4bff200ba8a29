-- keep / compress / expire per stored file as of 2024-04-01 00:00 UTC.
WITH f AS (
  SELECT path, zone, regexp_extract(path, '[^/]*$') AS name,
         CAST(floor(epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00' - modified_at) / 86400) AS INTEGER) AS age_days
  FROM file_listing)
SELECT path, zone, age_days,
  CASE WHEN zone = 'processed' AND age_days > 7 THEN 'expire'
       WHEN zone = 'errors' AND age_days > 30 THEN 'expire'
       WHEN zone = 'archive' AND age_days > 60 THEN 'expire'
       WHEN zone = 'staging' AND (ends_with(name, '.csv') OR ends_with(name, '.json') OR ends_with(name, '.tmp')) THEN 'expire'
       WHEN zone = 'logs' AND ends_with(name, '.log.gz') AND age_days > 90 THEN 'expire'
       WHEN zone = 'logs' AND ends_with(name, '.log') AND age_days > 3 THEN 'compress'
       WHEN zone = 'snapshots' AND starts_with(name, 'incremental_') AND age_days > 30 THEN 'expire'
       WHEN zone = 'snapshots' AND starts_with(name, 'full_') AND age_days > 90 THEN 'expire'
       ELSE 'keep' END AS action
FROM f
