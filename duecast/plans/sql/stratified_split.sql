SELECT id, stratum, usable_rows, side FROM {ranked_ids}
