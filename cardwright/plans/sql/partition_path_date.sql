-- Feed objects with the date named by their year=/month=/day= folders (DuckDB).
SELECT path,
       CASE WHEN regexp_extract(path, '(^|/)year=([0-9]{1,9})(/|$)', 2) <> ''
             AND regexp_extract(path, '(^|/)month=([0-9]{1,9})(/|$)', 2) <> ''
             AND regexp_extract(path, '(^|/)day=([0-9]{1,9})(/|$)', 2) <> ''
            THEN TRY_CAST(printf('%04d-%02d-%02d',
                   CAST(regexp_extract(path, '(^|/)year=([0-9]{1,9})(/|$)', 2) AS INTEGER),
                   CAST(regexp_extract(path, '(^|/)month=([0-9]{1,9})(/|$)', 2) AS INTEGER),
                   CAST(regexp_extract(path, '(^|/)day=([0-9]{1,9})(/|$)', 2) AS INTEGER)) AS DATE) END AS day
FROM feed_objects
