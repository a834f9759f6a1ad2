"""Generic operators over DataFrames: as-of lookup, ranking, growth, top-n, statistics, hierarchy."""
