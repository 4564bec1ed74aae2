-- Uses: detail_values
SELECT row_order, ach_n_valid, ach_mean_ss, gro_n_valid, gro_median_sgp, k12_enrollment_2024
FROM detail_values
WHERE NOT reissued AND NOT repaired
