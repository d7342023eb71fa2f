SELECT DISTINCT ON ($1_duns) $1_duns, $1 FROM ${$2} ORDER BY $1 NULLS LAST
