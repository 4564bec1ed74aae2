-- Uses: subgroup_facts
SELECT DISTINCT ON (school_code, indicator, subgroup)
       * EXCLUDE (reissued, repaired), if(reissued, 'inserted', 'kept') AS merge_action
FROM subgroup_facts
WHERE NOT repaired
ORDER BY reissued
