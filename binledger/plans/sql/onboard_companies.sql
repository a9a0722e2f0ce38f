-- The outcome of every request for a new company.
WITH checked AS (
    SELECT DISTINCT *,
        CASE WHEN length(control_method) > 255 THEN ['22001', 'control_method:too_long']
             WHEN length(c_full_name) > 255 THEN ['22001', 'c_full_name:too_long']
             WHEN length(short_name) > 128 THEN ['22001', 'short_name:too_long']
             WHEN length(job_title) > 128 THEN ['22001', 'job_title:too_long']
             WHEN length(l_full_name) > 255 THEN ['22001', 'l_full_name:too_long']
             WHEN length(num) > 255 THEN ['22001', 'num:too_long']
             WHEN inn < 0 THEN ['22003', 'inn:negative']
             WHEN is_subsidiary NOT IN (0, 1) THEN ['22003', 'is_subsidiary:bad_bit']
             WHEN length(start_date) <> 10
                 OR try_cast(start_date AS DATE)::TEXT IS DISTINCT FROM start_date
                 THEN ['22007', 'start_date:bad_date']
             WHEN inn IN (SELECT inn FROM companies) THEN ['23000', 'inn:duplicate']
        END AS own_fault
    FROM company_requests
),
judged AS (
    SELECT *, seq + (SELECT coalesce(max(company_id), 0) FROM companies) AS new_id,
           if(own_fault IS NULL AND inn IS NOT NULL
                  AND seq > min(seq) FILTER (own_fault IS NULL) OVER (PARTITION BY inn),
              ['23000', 'inn:duplicate'], own_fault) AS fault
    FROM checked
)
SELECT seq, if(fault IS NULL, new_id, NULL) AS company_id, fault[1] AS code,
       coalesce('Refused with code ' || fault[1] || ' (' || fault[2] || ')', 'ok') AS tran_result
FROM judged
