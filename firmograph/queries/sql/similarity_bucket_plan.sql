-- uses: similarity_candidates
WITH planned AS (
    SELECT ent_id, sector, target_size,
           ceil(count(*) OVER (PARTITION BY sector, target_size) / target_size)::INT AS buckets
    FROM (SELECT *, unnest([100, 1000, 10000]) AS target_size FROM similarity_candidates)
), filled AS (
    SELECT sector, target_size, buckets, ('0x' || md5(ent_id)[1:8])::BIGINT % buckets, count(*) AS n
    FROM planned GROUP BY ALL
)
SELECT sector, target_size, sum(n)::BIGINT AS company_count, buckets AS bucket_count,
       min(n) AS smallest_bucket, max(n) AS largest_bucket, sum(n * (n - 1) // 2)::BIGINT AS pair_count
FROM filled GROUP BY ALL
