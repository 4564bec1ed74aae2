SELECT DISTINCT ON (sch_number)
       sch_number AS school_code, sch_name AS school_name, dist_number AS district_code,
       emh_type, charter_yn, online_yn, aec_yn
FROM indicator_detail
WHERE sch_number <> 'ALL'
ORDER BY row_order
