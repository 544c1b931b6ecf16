"""Table operators: per-ticker series indicators, features, screens, rankings and data checks."""
