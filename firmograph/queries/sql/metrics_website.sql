-- uses: record_counts, records
WITH sites AS (
    SELECT *, try_cast(f['ipList'] AS JSON) AS addresses, try_cast(f['icpList'] AS JSON) AS filings
    FROM records WHERE collection = 'ent_website'
), written AS (
    SELECT ent_id, 1 AS choice, unnest(json_extract_string(addresses, '$[*].regDate')) AS text FROM sites
    UNION ALL SELECT ent_id, 2, unnest(json_extract_string(filings, '$[*].regDate')) FROM sites
), registered AS (
    SELECT ent_id, first(since ORDER BY choice, since) AS since
    FROM (
        SELECT *, CASE WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d')
                       THEN (make_date(text[1:4]::INT, 1, 1) + to_months(text[6:7]::INT - 1)
                             + to_days(text[9:10]::INT - 1))::DATE END AS since
        FROM written
    ) WHERE year(since) BETWEEN 1800 AND 9999 GROUP BY ent_id
), summed AS (
    SELECT ent_id,
           first(f['domain'] ORDER BY record_time DESC NULLS LAST, doc_id DESC NULLS LAST,
                 f['domain'] DESC) FILTER (f['domain'] IS NOT NULL) AS domain,
           bool_or(f['mCc'] = '1') AS service, bool_or(f['mHttps'] = '1') AS https,
           coalesce(sum(json_array_length(filings)), 0)::BIGINT AS icp_count
    FROM sites GROUP BY ent_id
)
SELECT ent_id, domain, (domain IS NULL)::INT AS no_domain,
       (service IS NOT TRUE)::INT AS no_online_service, (https IS NOT TRUE)::INT AS no_https,
       (coalesce(icp_count, 0) = 0)::INT AS no_icp, icp_count,
       CASE WHEN since < DATE '2020-12-01' THEN ceil((DATE '2020-12-01' - since) / 365)::INT END
           AS domain_age_count
FROM record_counts LEFT JOIN summed USING (ent_id) LEFT JOIN registered USING (ent_id)
