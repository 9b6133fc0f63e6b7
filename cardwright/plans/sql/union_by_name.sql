-- Card registrations and contact snapshots stacked by column name (DuckDB).
SELECT card_no, assign_date, mobile, mobile_original, first_name, email, CAST(NULL AS DATE) AS snapshot_date FROM card
UNION ALL
SELECT card_no, NULL, mobile, NULL, NULL, email, snapshot_date FROM contact
