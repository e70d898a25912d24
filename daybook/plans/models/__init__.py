"""Statistical and ML jobs for cases that manual rules and tolerances do not cover."""
