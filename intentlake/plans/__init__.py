"""Named queries over a folder of shop tables.

Each public function takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` and returns a DataFrame. Where SQL can state the result
exactly, the module also carries DuckDB SQL for it as a constant, used by the
test suite as an independent oracle.
"""
