-- Uses: district_accreditation
SELECT academic_year, accreditation_class AS tier, count(*) AS n
FROM district_accreditation
WHERE academic_year >= 2019
GROUP BY ALL
ORDER BY ALL
