"""Jobs and reports composed from the operators: layers, reports, analytics, audits."""
