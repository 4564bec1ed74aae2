-- Uses: district_profiles
SELECT * EXCLUDE (repaired) FROM district_profiles WHERE repaired
