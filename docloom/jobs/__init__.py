"""Entry points: each takes ``(spark, data_dir)``, reads the project's tables
from ``data_dir`` and returns one report as a lazy DataFrame."""
