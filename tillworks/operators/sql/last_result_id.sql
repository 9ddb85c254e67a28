-- The highest numeric id in the ledger.
SELECT coalesce(max(TRY_CAST(id AS BIGINT)), 0) FROM past_results WHERE regexp_full_match(id, '[0-9]{1,18}')
