SELECT nullif(pct_nbr, '') AS pct_nbr, nullif(ctry_code, '') AS ctry_code, nullif(inv_share, '') AS inv_share FROM registry
