"""Jobs that build and persist the feature table, with one row per applicant."""
