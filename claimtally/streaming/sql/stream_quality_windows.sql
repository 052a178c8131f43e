SELECT feed, to_timestamp(epoch(@utc_date(_source_ts))) AS window_start, count(*) AS received_count,
       count(*) FILTER (NOT ok) AS rejected_count,
       count(*) FILTER (epoch_us(_ingest_ts) - epoch_us(_source_ts) > 86400000000) AS late_count
FROM (SELECT 'claims' AS feed, _source_ts, _ingest_ts, ok FROM claim_records
      UNION ALL SELECT 'eob', _source_ts, _ingest_ts, ok FROM eob_records)
GROUP BY 1, 2
