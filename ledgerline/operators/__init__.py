"""DataFrame operators shared by the reports: counted facts, hierarchy joins, ordering, reshaping, integrity checks."""
