-- First date with a full 52-row exclusive baseline.
SELECT min(partition_date) FILTER (WHERE n_fix >= 52) AS first_date_with_full_52w_baseline FROM dual_frames
