"""Ready-made queries over a lake folder.

Each public function named after a query takes ``(spark, lake_dir)``, reads the
tables it needs from that folder and returns a lazy DataFrame. The
DataFrame-level functions beside them take tables and parameters, so the same
query runs for any product, variable, scale or period.
"""
