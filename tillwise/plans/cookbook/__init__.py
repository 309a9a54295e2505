"""Short example analyses of the bank's tables, each demonstrating one operator or function.

Copy one as a starting point for your own. Where the result can be expressed in SQL, an equivalent DuckDB query
follows the function under the same name in uppercase, and the tests compare the two.
"""
