-- uses: record_counts
SELECT ent_id, (n['ent_bids'] IS NULL)::INT AS no_bidding, (n['ent_brand'] IS NULL)::INT AS no_brand,
       (n['ent_goods'] IS NULL)::INT AS no_goods, n['ent_brand'] AS brand_count,
       n['ent_goods'] AS goods_count, n['ent_ecommerce'] AS ec_shop_count
FROM record_counts
