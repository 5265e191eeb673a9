"""DataFrame-to-DataFrame operators: typing, checks, first-arrival selection, ids, ranking."""
