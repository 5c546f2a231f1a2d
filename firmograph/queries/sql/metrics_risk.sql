-- uses: record_counts, records
SELECT ent_id, is_open::INT AS is_abnormally, (NOT is_open)::INT AS no_abnomaly_opt,
       n['ent_abnormal_opt'] AS abnormal_count, n['ent_punishment'] AS punishment_count,
       (n['ent_punishment'] IS NULL)::INT AS no_punishment,
       (n['ent_court_notice'] IS NULL)::INT AS no_court_notice,
       (n['ent_court_paper'] IS NULL)::INT AS no_judicial_paper,
       (n['ent_equity_pledged'] IS NULL)::INT AS no_equity_pledge, (NOT illegal)::INT AS no_illegal
FROM record_counts JOIN (
    SELECT ent_id,
           bool_or(collection = 'ent_abnormal_opt' AND f['abntime'] IS NOT NULL
                   AND f['remDate'] IS NULL) AS is_open,
           bool_or(collection = 'ent_punishment' AND f['illegaContent'] IS NOT NULL) AS illegal
    FROM records GROUP BY ent_id
) USING (ent_id)
