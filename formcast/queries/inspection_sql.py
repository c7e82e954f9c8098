"""DuckDB SQL equivalents of the exactly reproducible :mod:`formcast.queries.inspection` queries."""

from formcast.queries.inputs_sql import ENTRIES_CTE, FOLDS_CTE, SHRINKAGE_CTE

GROUP_PRIOR_MEANS = (
    f"WITH {ENTRIES_CTE}, {FOLDS_CTE}, {SHRINKAGE_CTE} SELECT * FROM means"
)

SHRINKAGE_WEIGHT_SEARCH = f"""
WITH {ENTRIES_CTE}, {FOLDS_CTE}, {SHRINKAGE_CTE} SELECT prior, step, k, sse, chosen FROM trials WHERE fold = 36
"""
