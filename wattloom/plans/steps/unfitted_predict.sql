SELECT id, 0::DOUBLE AS predicted FROM scoring_rows
