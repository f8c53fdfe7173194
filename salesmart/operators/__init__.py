"""Table-level operators: silver cleaning, gold marts, checks, reports and more."""
