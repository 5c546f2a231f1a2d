-- uses: clean_lines
WITH batch AS (
    SELECT * FROM clean_lines
    WHERE collection = 'ent_website' AND load_date > DATE '2020-11-21' AND f['domainTitle'] IS NOT NULL
), targets AS (
    SELECT s.* FROM store_websites AS s SEMI JOIN batch USING (ent_id)
    QUALIFY row_number() OVER (PARTITION BY ent_id ORDER BY doc_id) = 1
), addresses AS (
    SELECT ent_id, unnest(ip_list, max_depth := 2) FROM targets
    UNION
    SELECT ent_id, entry ->> 'domain', entry ->> 'regDate',
           from_json(entry -> 'ips', '[{"ip": "VARCHAR", "loc": "VARCHAR"}]')
    FROM (SELECT *, unnest(json_extract(try_cast(f['ipList'] AS JSON), '$[*]')) AS entry FROM batch)
), filings AS (
    SELECT ent_id, unnest(icp_list, max_depth := 2) FROM targets
    UNION
    SELECT ent_id, entry ->> 'icp', entry ->> 'regDate'
    FROM (SELECT *, unnest(json_extract(try_cast(f['icpList'] AS JSON), '$[*]')) AS entry FROM batch)
)
SELECT coalesce(t.doc_id, b.doc_id) AS doc_id, b.ent_id, f['domain'] AS site_domain,
       f['domainTitle'] AS domain_title,
       (SELECT count(*) FROM addresses AS a WHERE a.ent_id = b.ent_id)::INT AS ip_count,
       (SELECT count(*) FROM filings AS a WHERE a.ent_id = b.ent_id)::INT AS icp_count,
       coalesce((SELECT list_sort(list_distinct(list(icp))) FROM filings AS a
                 WHERE a.ent_id = b.ent_id), []) AS icps,
       CASE WHEN t.doc_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM batch AS b LEFT JOIN targets AS t ON t.ent_id = b.ent_id
QUALIFY row_number() OVER (PARTITION BY b.ent_id ORDER BY load_date DESC, record_time DESC NULLS LAST,
    b.doc_id DESC NULLS LAST, f['domainTitle'] DESC, f['domain'] DESC NULLS LAST) = 1
UNION ALL
SELECT doc_id, ent_id, site_domain, domain_title, coalesce(len(ip_list), 0)::INT,
       coalesce(len(icp_list), 0)::INT,
       coalesce(list_sort(list_distinct([entry.icp FOR entry IN icp_list])), []), 'kept'
FROM store_websites ANTI JOIN targets USING (doc_id)
