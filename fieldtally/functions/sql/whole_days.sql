-- Whole 24-hour periods between two instants, truncated toward zero.
(epoch_us($2) - epoch_us($1)) // 86400000000
