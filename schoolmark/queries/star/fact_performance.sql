-- Uses: school_facts
SELECT * EXCLUDE (reissued, repaired) FROM school_facts WHERE NOT reissued AND NOT repaired
