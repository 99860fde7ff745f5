"""Finance jobs composed from the generic operators.

Each module holds DataFrame -> DataFrame functions plus `run_*` functions that take
(spark, folder of raw tables) and return the job's result.
"""
