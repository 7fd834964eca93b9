"""Batch medallion pipeline (raw CSV to Bronze, Silver and four Gold tables) and its reports."""
