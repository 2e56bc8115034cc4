-- Spike and drop counts and peak z under both frames.
SELECT CAST(count(*) FILTER (WHERE z_cur > 3) AS BIGINT) AS spikes_current_logic,
       CAST(count(*) FILTER (WHERE z_fix > 3 AND n_fix > 10) AS BIGINT) AS spikes_corrected_logic,
       CAST(count(*) FILTER (WHERE z_cur < -3) AS BIGINT) AS drops_current_logic,
       CAST(count(*) FILTER (WHERE z_fix < -3 AND n_fix > 10) AS BIGINT) AS drops_corrected_logic,
       max(z_cur) AS max_z_current, max(z_fix) AS max_z_corrected
FROM dual_frames
