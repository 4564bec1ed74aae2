-- Uses: school_gaps
SELECT * EXCLUDE (repaired, district_code) FROM school_gaps WHERE NOT repaired
