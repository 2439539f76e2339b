"""Data quality checks that validate stored and incoming rows against the shop's rules without modifying any table."""
