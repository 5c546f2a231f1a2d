-- uses: clean_lines
WITH natural_keys(collections, key_fields, required) AS (VALUES
    (['new_media', 'brand', 'software'], ['name'], NULL),
    (['recruit', 'news'], ['title'], NULL),
    (['licence'], ['licNo'], NULL),
    (['cert'], ['certNo'], NULL),
    (['promotion'], ['content'], NULL),
    (['goods'], ['goodsName'], NULL),
    (['ecommerce'], ['shopName'], NULL),
    (['trademark'], ['tmId'], NULL),
    (['invest_company'], ['brunch'], NULL),
    (['equity_pledged'], ['equityNo'], NULL),
    (['funding_event'], ['pubDate'], NULL),
    (['shareholder'], ['inv'], NULL),
    (['apps'], ['appName', 'appStores'], NULL),
    (['abnormal_opt'], ['abntime', 'speCauseCN'], NULL),
    (['keyperson'], ['name', 'positionCN'], NULL),
    (['alterinfo'], ['altItemCN', 'altDate', 'altBe', 'altAf'], NULL),
    (['punishment'], ['decNo', 'publicDate'], 'caseId'),
    (['patent'], ['pubNo'], 'name'),
    (['annual_report'], ['anCheYear'], 'pripId')
), keyed AS (
    SELECT collection, ent_id,
           array_to_string([coalesce(f[name], '') FOR name IN key_fields], '|') AS natural_key,
           load_date, record_time, doc_id
    FROM clean_lines
    JOIN (SELECT *, 'ent_' || unnest(collections) AS collection FROM natural_keys) USING (collection)
    WHERE f[coalesce(required, key_fields[1])] IS NOT NULL
)
SELECT * FROM keyed
QUALIFY row_number() OVER (PARTITION BY collection, ent_id, natural_key
    ORDER BY load_date DESC, record_time DESC NULLS LAST, doc_id DESC NULLS LAST) = 1
