-- All transactions with the partition column last, as read back from day folders (DuckDB).
SELECT transaction_id, card_no, terminal_id, transaction_date, total_txn_value, std_points_value, bonus_points_value,
       tx_type_code, merch_ref, form_of_pmt, source, statement_id, name, card_type, partition_dt
FROM txn
