-- uses: winsorised_movements as binned_values, equal_width_bins
SELECT * EXCLUDE (series) FROM equal_width_bins
