SELECT row_order, nullif(school_code, '') AS school_code, nullif(school_name, '') AS school_name,
       nullif(district_code, '') AS district_code, nullif(school_level, '') AS school_level,
       nullif(school_type, '') AS school_type, is_active
FROM school_directory
