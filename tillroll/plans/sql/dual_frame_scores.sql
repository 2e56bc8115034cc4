-- Inclusive and exclusive trailing-frame scores of every valid store-week.
SELECT * FROM dual_frames
