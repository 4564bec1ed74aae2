-- Uses: anomaly_scores
SELECT count(*) AS n_scored,
       count(*) FILTER (is_anomaly = 1) AS n_anomalies,
       count(*) FILTER (anomaly_direction = 'spike') AS n_spikes,
       count(*) FILTER (anomaly_direction = 'drop') AS n_drops,
       count(*) FILTER (anomaly_direction = 'spike' AND academic_year = 2024) AS n_spikes_2024,
       count(*) FILTER (anomaly_direction = 'drop' AND academic_year = 2024) AS n_drops_2024
FROM anomaly_scores
