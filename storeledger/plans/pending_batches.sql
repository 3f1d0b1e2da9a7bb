-- Ready store-days not yet reported by a run that ended 2025-09-15 00:00 UTC.
SELECT store, report_date, ready_at FROM pairing WHERE ready_at > TIMESTAMPTZ '2025-09-15 00:00:00+00'
