"""Data quality: profiling, rule reports, quarantine tables and load quality gates."""
