-- uses: home_odds_series as binned_values, equal_width_bins
SELECT * FROM equal_width_bins
