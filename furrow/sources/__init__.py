"""Where data comes from and goes to: feed tables, delivery files, stored tables."""
