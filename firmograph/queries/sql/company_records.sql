-- The records of the ids that have a master record.
-- uses: records
SELECT * FROM records WHERE ent_id IN (SELECT ent_id FROM records WHERE collection = 'ent')
