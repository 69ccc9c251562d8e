"""Jobs for splitting the applicant data and handling class imbalance."""
