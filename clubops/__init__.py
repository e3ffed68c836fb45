"""DataFrame operators and bulk jobs for a membership business that also sells over the counter.

Reports (membership status, stock, sales, activity) are functions from DataFrames to DataFrames;
form submissions are applied in bulk from a table of requests. See `clubops.queries` for
ready-to-run entry points over a folder of tables.
"""

__version__ = "0.1.0"
