-- Uses: subgroup_facts
SELECT * EXCLUDE (reissued, repaired) FROM subgroup_facts WHERE NOT reissued AND NOT repaired
