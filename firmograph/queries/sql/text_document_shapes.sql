-- For the collections whose documents are lists of texts: each source field and its output name.
SELECT family, collection, split_part(field, '>', 1) AS source, split_part(field, '>', -1) AS name
FROM (
    SELECT family, collection, unnest(fields) AS field
    FROM (VALUES
        ('registry', 'ent_a_taxpayer', ['year>taxAYear']),
        ('registry', 'ent_abnormal_opt', ['speCauseCN', 'abntime', 'remDate']),
        ('registry', 'ent_cert', ['certType', 'certNo', 'pubDate', 'expireDate']),
        ('registry', 'ent_court_notice', ['caseDesc']),
        ('registry', 'ent_funding_event', ['stag', 'pubDate']),
        ('registry', 'ent_licence', ['licAnth', 'licNameCN']),
        ('registry', 'ent_punishment', ['issueDate', 'illegalType']),
        ('catalog', 'ent_brand', ['name>brandName']),
        ('catalog', 'ent_copyrights', ['name>crName']),
        ('catalog', 'ent_ecommerce', ['entName', 'shopName', 'shopRate', 'itemCategories']),
        ('catalog', 'ent_goods', ['goodsName']),
        ('catalog', 'ent_new_media', ['name>mediaTitle']),
        ('catalog', 'ent_news', ['title>newsTitles']),
        ('catalog', 'ent_patent', ['name>patentName']),
        ('catalog', 'ent_trademark', ['name>tmName', 'propertyEndDate'])
    ) AS shapes(family, collection, fields)
)
