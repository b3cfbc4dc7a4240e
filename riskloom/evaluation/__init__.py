"""Cost-based evaluation of model scores.

These functions take scored rows from any model, with `risk_score` and the columns added by `with_risk_columns`, and
return one result per group, using `by` as the grouping columns.
"""
