"""regtidy: clean, profile, compare, patch and merge registration tables on Spark.

The package is organised by role:

* ``functions``  - column expressions (cleaning rules, null-safe keys, cell text).
* ``sources``    - readers, parsers and writers for tables and delivered files.
* ``operators``  - DataFrame -> DataFrame building blocks (align, diff, merge, patch, profile).
* ``plans``      - named jobs that read a data folder and return a result DataFrame.
* ``streaming``  - the incremental versions of those jobs (Structured Streaming).
"""

__version__ = "0.1.0"
