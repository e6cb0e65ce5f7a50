"""Data products built from the operators: the retail star schema, loan reports, versioned
per-state counts, customer change capture and loan payment totals."""
