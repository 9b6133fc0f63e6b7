-- The first 1000 txn rows in the stated order (DuckDB).
SELECT * FROM txn
ORDER BY transaction_id NULLS FIRST, partition_dt NULLS FIRST, card_no NULLS FIRST, terminal_id NULLS FIRST,
         transaction_date NULLS FIRST, total_txn_value NULLS FIRST, std_points_value NULLS FIRST,
         bonus_points_value NULLS FIRST, tx_type_code NULLS FIRST, merch_ref NULLS FIRST, form_of_pmt NULLS FIRST,
         source NULLS FIRST, statement_id NULLS FIRST, name NULLS FIRST, card_type NULLS FIRST
LIMIT 1000
