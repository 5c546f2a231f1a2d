-- uses: clean_lines, new_document_lines
WITH signs AS (
    SELECT ent_id, list(DISTINCT CASE collection
               WHEN 'ent_growingup' THEN 'growth ' || f['category']
               WHEN 'ent_contacts' THEN 'contact ' || f['type']
               WHEN 'ent_website' THEN CASE WHEN f['domain'] IS NOT NULL THEN 'has domain' END
               WHEN 'ent_abnormal_opt'
                   THEN CASE WHEN f['abntime'] IS NOT NULL AND f['remDate'] IS NULL THEN 'is open' END
               ELSE collection END) AS seen
    FROM new_document_lines GROUP BY ent_id
), kinds AS (
    SELECT ent_id, string_agg(f['certType'], ',') AS new_types FROM clean_lines
    WHERE collection = 'ent_cert' AND load_date > DATE '2020-11-21' GROUP BY ent_id
)
SELECT index_id, ent_id,
       CASE WHEN new_types IS NULL THEN cert_type ELSE array_to_string(list_sort(list_distinct(
           regexp_extract_all(concat(cert_type, ',', new_types), '[^,]+'))), ',') END AS cert_type,
       CASE WHEN list_contains(seen, 'is open') THEN 1 ELSE is_abnormally END AS is_abnormally,
       CASE WHEN list_contains(seen, 'growth 3') THEN 1 ELSE is_high_tech END AS is_high_tech,
       CASE WHEN list_contains(seen, 'ent_listed') THEN 1 ELSE is_stock END AS is_stock,
       CASE WHEN list_contains(seen, 'ent_a_taxpayer') THEN 1 ELSE is_tax_a_rate END AS is_tax_a_rate,
       CASE WHEN list_contains(seen, 'ent_top500') THEN 1 ELSE is_top500 END AS is_top500,
       CASE WHEN list_contains(seen, 'ent_apps') THEN 0 ELSE no_app END AS no_app,
       CASE WHEN list_contains(seen, 'ent_cert') THEN 0 ELSE no_cert END AS no_cert,
       CASE WHEN list_contains(seen, 'has domain') THEN 0 ELSE no_domain END AS no_domain,
       CASE WHEN list_contains(seen, 'contact 3') THEN 0 ELSE no_email END AS no_email,
       CASE WHEN list_contains(seen, 'ent_equity_pledged') THEN 0 ELSE no_equity_pledge END
           AS no_equity_pledge,
       CASE WHEN list_contains(seen, 'contact 1') THEN 0 ELSE no_mobile END AS no_mobile,
       CASE WHEN list_contains(seen, 'ent_news') THEN 0 ELSE no_news END AS no_news,
       CASE WHEN list_contains(seen, 'ent_patent') THEN 0 ELSE no_patent END AS no_patent,
       CASE WHEN list_contains(seen, 'contact 2') THEN 0 ELSE no_tel END AS no_tel
FROM company_index LEFT JOIN signs USING (ent_id) LEFT JOIN kinds USING (ent_id)
