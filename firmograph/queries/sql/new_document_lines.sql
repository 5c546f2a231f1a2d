-- The clean lines of the documents that first appear after the base load.
-- uses: clean_lines
SELECT * FROM clean_lines WHERE doc_id IS NOT NULL
QUALIFY min(load_date) OVER (PARTITION BY collection, ent_id, doc_id) > DATE '2020-11-21'
