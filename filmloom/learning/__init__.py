"""Models that impute missing source data and extend the hand-written cleaning rules."""
