"""Ready-made jobs over a folder of delivered tables.

Each public function takes ``(spark, source_dir)``, reads the tables it needs
from ``source_dir`` and returns one lazy DataFrame.  Parameters such as report
days have defaults and can be passed as keywords.
"""
