SELECT subject AS feature, psi, status,
       round(baseline_mean::DECIMAL(38, 9), 2)::DOUBLE AS train_mean,
       round(mean::DECIMAL(38, 9), 2)::DOUBLE AS current_mean,
       round(100 * abs(baseline_mean - mean) / (baseline_mean + 0.001), 1) AS mean_shift_pct,
       (row_number() OVER (ORDER BY psi DESC, subject))::INT AS psi_rank
FROM {stability_index}
