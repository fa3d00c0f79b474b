"""End-to-end jobs that wire the operators to a folder of tables."""
