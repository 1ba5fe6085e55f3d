"""dryspell: drought and hydro-climate analytics on Spark DataFrames.

Operators take and return DataFrames and work on every cell, zone, station or
issue in one job. ``dryspell.plans`` holds the ready-made queries that read a
data-lake folder; ``dryspell.operators`` the reusable DataFrame operators;
``dryspell.functions`` column expressions; ``dryspell.sources`` readers, writers
and schema contracts; ``dryspell.streaming`` the incremental jobs.
"""

__version__ = "0.1.0"
