-- Incoming files modified strictly after 2024-03-30 00:00 UTC, .tmp excluded.
SELECT path, modified_at, size_bytes
FROM file_listing
WHERE starts_with(path, 'incoming/') AND NOT ends_with(path, '.tmp')
  AND modified_at > TIMESTAMPTZ '2024-03-30 00:00:00+00'
