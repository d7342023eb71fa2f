-- First day of the UTC day, month or quarter of an instant.
date_trunc('$1', timezone('UTC', $2))::DATE
