-- Uses: detail_values
SELECT row_order, pct_pts_earn, ach_percentile, pwr_grad_rate_4yr, pwr_grad_rate_5yr, pwr_rate
FROM detail_values
WHERE NOT reissued AND NOT repaired
