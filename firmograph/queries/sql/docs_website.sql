-- uses: company_records
SELECT doc_id, ent_id, f['domainTitle'] AS domain_title, f['ip'] AS ip_address,
       f['soWeight'] AS so_weight, f['baiduIndex'] AS baidu_index, f['soIndex'] AS so_index,
       f['domainDesc'] AS domain_desc, f['domainKeyword'] AS domain_keyword,
       nullif(array_to_string([feature[2] FOR feature IN [
           ['mUser', '注册登录'], ['mEnglish', '英文版本'], ['m400', '400电话'], ['mCase', '案例'],
           ['mApps', 'app下载'], ['mJionus', '加入我们'], ['mProducts', '产品介绍'],
           ['mMerchants', '招商信息'], ['mSolution', '解决方案']
       ] IF f[feature[1]] = '1'], ','), '') AS index_layout
FROM company_records WHERE collection = 'ent_website'
