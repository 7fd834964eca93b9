"""Row-level Column expressions shared by batch and streaming jobs.

All of them use built-in JVM functions, so they stay inside whole-stage code generation.
"""
