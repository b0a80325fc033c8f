"""DataFrame operators: cohort, pseudonyms, admissions, signals, delivery and reports."""
