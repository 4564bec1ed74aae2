-- The school dimension without its district, since facts carry their own.
-- Uses: dim_school
SELECT school_code, school_name, emh_type, charter_yn FROM dim_school
