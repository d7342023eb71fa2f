-- A non-negative quotient, rounded half up to one decimal.
((($1) * 100 // nullif($2, 0) + 5) // 10)::DOUBLE / 10
