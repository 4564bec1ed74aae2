-- Uses: equity_gaps
SELECT unnest(['All students', 'FRL eligible', 'Multilingual', 'Students w/ IEP']) AS subgroup,
       unnest([count(ach_all), count(ach_frl), count(ach_ell), count(ach_iep)]) AS n_schools,
       unnest([avg(ach_all), avg(ach_frl), avg(ach_ell), avg(ach_iep)]) AS mean_achievement
FROM equity_gaps
WHERE ach_all IS NOT NULL
