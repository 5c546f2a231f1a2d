-- uses: masters
SELECT ent_id, f['entName'] AS ent_name, f['uniscId'] AS unisc_id, f['regNo'] AS reg_no,
       f['legalName'] AS legal_name, f['entTypeCN'] AS ent_type_cn,
       nullif(regexp_extract(f['corpStatusString'], '^(存续|在业|吊销|注销|迁入|迁出|停业|清算)'), '')
           AS corp_status,
       f['estDate']::DATE AS est_date, f['apprDate']::DATE AS appr_date,
       CASE WHEN regexp_full_match(f['regCaption'], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(f['regCaption'] AS DECIMAL(18, 2)) END AS reg_caption,
       f['regCapCurCN'] AS reg_cap_cur_cn,
       try_cast(regexp_extract(f['employeesMin'], '^[+-]?\d+$') AS INT) AS employees_min,
       try_cast(regexp_extract(f['employeesMax'], '^[+-]?\d+$') AS INT) AS employees_max,
       f['regProv'] AS reg_prov, f['regCity'] AS reg_city, f['dom'] AS dom, f['opScope'] AS op_scope,
       CASE WHEN isfinite(point[1]) AND isfinite(point[2]) THEN point[1:2] END AS location,
       f['createdAt']::TIMESTAMP AS created_at, f['updatedAt']::TIMESTAMP AS updated_at
FROM (
    SELECT *, [try_cast(axis AS DOUBLE)
               FOR axis IN json_extract_string(try_cast(f['location'] AS JSON), '$.coordinates[*]')]
              AS point
    FROM masters
)
