"""Complete reports, one module per workload.

Each report is a function of input DataFrames; each has a companion ``run_*`` job taking
``(spark, folder)`` that reads the named tables from ``folder`` and returns the report.
Where a report's result can be stated in SQL, the module carries that SQL as a constant
(``*_SQL``) over tables registered under their own names; the tests compare the two.
"""
