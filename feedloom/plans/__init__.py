"""Built-in queries. Each takes a SparkSession and an input directory and returns a DataFrame.

A query applies the library's operators and jobs to the input tables. Queries that write output use
a new scratch directory and return the output read back from it. Where a result can be expressed in
plain SQL, a reference statement is stored next to the query, and the tests compare the two.
"""
