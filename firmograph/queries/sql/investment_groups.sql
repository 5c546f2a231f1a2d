-- uses: masters, company_records
WITH RECURSIVE links AS (
    SELECT DISTINCT ent_id AS holder, held
    FROM company_records JOIN (
        SELECT f['entName'] AS name, min(ent_id) AS held FROM masters GROUP BY 1 HAVING count(*) = 1
    ) ON name = f['brunch']
    WHERE collection = 'ent_invest_company' AND ent_id <> held
), both_ways AS (
    SELECT holder AS one, held AS other FROM links UNION SELECT held, holder FROM links
), reached AS (
    SELECT ent_id AS origin, ent_id FROM masters
    UNION
    SELECT origin, other FROM reached JOIN both_ways ON one = ent_id WHERE other > origin
)
SELECT ent_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM links WHERE holder = ent_id) AS holding_count,
       (SELECT count(*) FROM links WHERE held = ent_id) AS holder_count
FROM (SELECT ent_id, min(origin) AS group_id FROM reached GROUP BY ent_id)
