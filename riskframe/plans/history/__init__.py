"""Jobs that aggregate loan histories per loan or per applicant."""
