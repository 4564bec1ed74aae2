-- Uses: school_report, anomaly_counts, gap_counts
WITH findings AS (
    SELECT MAP {
        'Total schools (2024)': count(*)::VARCHAR,
        'Total districts (2024)': count(DISTINCT district_code)::VARCHAR,
        'Schools - Performance Plan': (count(*) FILTER (tier_rank = 4))::VARCHAR,
        'Schools - Improvement Plan': (count(*) FILTER (tier_rank = 3))::VARCHAR,
        'Schools - Priority Improvement': (count(*) FILTER (tier_rank = 2))::VARCHAR,
        'Schools - Turnaround': (count(*) FILTER (tier_rank = 1))::VARCHAR,
        'Avg composite score': printf('%.1f%%', avg(composite_score)),
        'Avg MGP (growth)': printf('%.1f', avg(gro_median_sgp))
    } AS found
    FROM school_report
    UNION ALL
    SELECT MAP {'Anomalies flagged (2022-2024)': n_anomalies::VARCHAR} FROM anomaly_counts
    UNION ALL
    SELECT MAP {
        'Schools w/ large FRL gap': n_large_frl::VARCHAR,
        'Schools w/ large ELL gap': n_large_ell::VARCHAR,
        'Schools w/ large IEP gap': n_large_iep::VARCHAR
    }
    FROM gap_counts
)
SELECT unnest(map_keys(found)) AS metric, unnest(map_values(found)) AS value FROM findings
