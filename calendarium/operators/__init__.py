"""DataFrame operators: cleaning, audits, reports and profiles of the calendar."""
