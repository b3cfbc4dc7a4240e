"""Reports over the star schema. Input facts must include the columns added by `with_risk_columns`."""
