-- Rule entries that validation skips.
SELECT rule_file, seq, entry_id, reject_reason AS reason FROM rule_checked WHERE reject_reason IS NOT NULL
