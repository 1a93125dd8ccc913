"""Rising and falling streaks, and the rankings built on them."""
