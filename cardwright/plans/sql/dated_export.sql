-- Rows read back from the dated export of 2024-08-08 to 2024-08-10 after day 2024-08-10 was re-run empty (DuckDB).
SELECT partition_dt AS export_day, transaction_id, NULLIF(card_no, '') AS card_no, NULLIF(terminal_id, '') AS terminal_id, transaction_date,
       partition_dt, total_txn_value, std_points_value, bonus_points_value, NULLIF(tx_type_code, '') AS tx_type_code,
       NULLIF(merch_ref, '') AS merch_ref, NULLIF(form_of_pmt, '') AS form_of_pmt, NULLIF(source, '') AS source,
       NULLIF(statement_id, '') AS statement_id, NULLIF(name, '') AS name, NULLIF(card_type, '') AS card_type
FROM txn WHERE partition_dt BETWEEN DATE '2024-08-08' AND DATE '2024-08-09'
